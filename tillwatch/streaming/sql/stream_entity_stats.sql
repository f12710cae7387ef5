SELECT card1, addr1, anchor_day,
    count(*) AS row_count,
    max(transactiondt) AS last_dt,
    avg(transactionamt) AS amount_mean,
    stddev_samp(transactionamt) AS amount_std,
    count(DISTINCT p_emaildomain) AS domain_count
FROM payments WHERE train_label = 0
GROUP BY card1, addr1, anchor_day
