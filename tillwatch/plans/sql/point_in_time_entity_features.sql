SELECT train_label, transactionid,
    count(*) OVER history AS prior_rows,
    avg(transactionamt) OVER history AS prior_amount_mean,
    stddev_samp(transactionamt) OVER history AS prior_amount_std,
    count(DISTINCT p_emaildomain) OVER history AS prior_domains,
    transactiondt - max(transactiondt) OVER history AS seconds_since_last
FROM payments
WINDOW history AS (
    PARTITION BY card1, addr1, anchor_day ORDER BY transactiondt
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
