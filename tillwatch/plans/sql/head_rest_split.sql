SELECT
    CASE WHEN row_number() OVER (ORDER BY transactiondt, transactionid) <= 4 * count(*) OVER () // 5
        THEN 'head' ELSE 'rest' END AS piece,
    transactionid, transactiondt, isfraud, deviceinfo
FROM train_transaction LEFT JOIN train_identity USING (transactionid)
