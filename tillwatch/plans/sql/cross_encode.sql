WITH counted AS (
    SELECT train_label, transactionid, card1, addr1, p_emaildomain, r_emaildomain,
        count(*) OVER (PARTITION BY card1, addr1) AS pair_rows,
        count(*) OVER (PARTITION BY card1, addr1, p_emaildomain) AS triple_rows,
        count(*) OVER (PARTITION BY p_emaildomain, r_emaildomain) AS domain_rows
    FROM sides
),
paired AS (
    SELECT *,
        dense_rank() OVER (ORDER BY pair_rows DESC, card1 NULLS FIRST, addr1 NULLS FIRST) - 1
            AS card1_addr1
    FROM counted
)
SELECT train_label, transactionid, card1_addr1,
    dense_rank() OVER (ORDER BY triple_rows DESC, card1_addr1, p_emaildomain NULLS FIRST) - 1
        AS card1_addr1_p_emaildomain,
    dense_rank() OVER (
        ORDER BY domain_rows DESC, p_emaildomain NULLS FIRST, r_emaildomain NULLS FIRST
    ) - 1 AS p_emaildomain_r_emaildomain
FROM paired
