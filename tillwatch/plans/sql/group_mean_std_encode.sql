SELECT train_label, transactionid,
    coalesce(avg(nullif(transactionamt, -1)) OVER by_card, -1) AS transactionamt_card1_mean,
    coalesce(stddev_samp(nullif(transactionamt, -1)) OVER by_card, -1) AS transactionamt_card1_std,
    coalesce(avg(nullif(transactionamt, -1)) OVER by_pair, -1) AS transactionamt_card1_addr1_mean,
    coalesce(stddev_samp(nullif(transactionamt, -1)) OVER by_pair, -1)
        AS transactionamt_card1_addr1_std,
    coalesce(avg(nullif(transactionamt, -1)) OVER by_triple, -1)
        AS transactionamt_card1_addr1_p_emaildomain_mean,
    coalesce(stddev_samp(nullif(transactionamt, -1)) OVER by_triple, -1)
        AS transactionamt_card1_addr1_p_emaildomain_std,
    coalesce(avg(nullif(d9, -1)) OVER by_card, -1) AS d9_card1_mean,
    coalesce(stddev_samp(nullif(d9, -1)) OVER by_card, -1) AS d9_card1_std,
    coalesce(avg(nullif(d9, -1)) OVER by_pair, -1) AS d9_card1_addr1_mean,
    coalesce(stddev_samp(nullif(d9, -1)) OVER by_pair, -1) AS d9_card1_addr1_std,
    coalesce(avg(nullif(d9, -1)) OVER by_triple, -1) AS d9_card1_addr1_p_emaildomain_mean,
    coalesce(stddev_samp(nullif(d9, -1)) OVER by_triple, -1) AS d9_card1_addr1_p_emaildomain_std,
    coalesce(avg(nullif(d11, -1)) OVER by_card, -1) AS d11_card1_mean,
    coalesce(stddev_samp(nullif(d11, -1)) OVER by_card, -1) AS d11_card1_std,
    coalesce(avg(nullif(d11, -1)) OVER by_pair, -1) AS d11_card1_addr1_mean,
    coalesce(stddev_samp(nullif(d11, -1)) OVER by_pair, -1) AS d11_card1_addr1_std,
    coalesce(avg(nullif(d11, -1)) OVER by_triple, -1) AS d11_card1_addr1_p_emaildomain_mean,
    coalesce(stddev_samp(nullif(d11, -1)) OVER by_triple, -1) AS d11_card1_addr1_p_emaildomain_std
FROM sides
WINDOW by_card AS (PARTITION BY card1),
    by_pair AS (PARTITION BY card1, addr1),
    by_triple AS (PARTITION BY card1, addr1, p_emaildomain)
