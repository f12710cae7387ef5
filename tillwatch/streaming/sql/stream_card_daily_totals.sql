SELECT card1,
    (TIMESTAMP '2017-11-30' + to_seconds(transactiondt))::DATE AS pay_date,
    count(*) AS payment_count,
    round(fsum(transactionamt), 3) AS amount_total
FROM latest_deliveries GROUP BY ALL
