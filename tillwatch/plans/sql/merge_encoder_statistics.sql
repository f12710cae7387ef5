SELECT card1, addr1,
    count(*) AS row_count,
    count(*) / (SELECT count(*) FROM sides) AS share,
    avg(transactionamt) AS amount_mean,
    stddev_samp(transactionamt) AS amount_std,
    count(DISTINCT p_emaildomain) AS domain_count
FROM sides GROUP BY card1, addr1
