SELECT transactionid, transactiondt, transactionamt, productcd, card1, addr1, p_emaildomain,
    c1, c2, c5, c11, c13, d1, d15, delivery_id
FROM (
    SELECT * FROM latest_deliveries
    UNION ALL BY NAME
    SELECT * FROM test_transaction ANTI JOIN transaction_feed USING (transactionid)
)
