SELECT dt_m, productcd,
    count(*) AS row_count,
    count(*) FILTER (isfraud = 1) AS fraud_count,
    fraud_count / row_count AS fraud_rate,
    round(fsum(transactionamt), 3) AS amount_total,
    round(fsum(transactionamt * isfraud), 3) AS fraud_amount,
    count(DISTINCT card1) AS card_count,
    count(*) FILTER (transactionid IN (SELECT transactionid FROM train_identity)) / row_count
        AS identity_share
FROM labelled GROUP BY dt_m, productcd
