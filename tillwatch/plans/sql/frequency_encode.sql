SELECT train_label, transactionid,
    count(*) OVER (PARTITION BY addr1) / total AS addr1_fe,
    count(*) OVER (PARTITION BY card1) / total AS card1_fe,
    count(*) OVER (PARTITION BY card2) / total AS card2_fe,
    count(*) OVER (PARTITION BY card3) / total AS card3_fe,
    count(*) OVER (PARTITION BY p_emaildomain) / total AS p_emaildomain_fe,
    CASE WHEN dist1 = -1 THEN -1 ELSE count(*) OVER (PARTITION BY dist1) / total END AS dist1_fe
FROM (SELECT *, count(*) OVER () AS total FROM sides)
