SELECT card1, addr1, anchor_day,
    count(*) FILTER (train_label = 1) AS train_rows,
    count(*) FILTER (train_label = 0) AS test_rows,
    count(*) FILTER (isfraud = 1) AS fraud_count,
    min(transactiondt) AS first_dt,
    max(transactiondt) AS last_dt,
    count(DISTINCT dt_m) AS month_count,
    round(fsum(transactionamt), 3) AS amount_total,
    first(p_emaildomain ORDER BY domain_rows DESC, p_emaildomain) AS top_domain
FROM (
    SELECT *,
        count(p_emaildomain) OVER (PARTITION BY card1, addr1, anchor_day, p_emaildomain) AS domain_rows
    FROM payments
)
GROUP BY card1, addr1, anchor_day
