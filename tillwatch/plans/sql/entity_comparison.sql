SELECT train_label, transactionid, card1, addr1, anchor_day,
    count(*) OVER entity / count(*) OVER () AS entity_share,
    avg(transactionamt) OVER entity AS amount_mean,
    stddev_samp(transactionamt) OVER entity AS amount_std,
    CASE WHEN abs(amount_mean) >= 0.001 THEN transactionamt / amount_mean END AS amount_ratio,
    count(DISTINCT p_emaildomain) OVER entity AS domain_count,
    count(DISTINCT id_02) OVER entity AS device_count
FROM joined
WINDOW entity AS (PARTITION BY card1, addr1, anchor_day)
