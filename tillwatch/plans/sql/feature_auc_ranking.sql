WITH numbers AS (
    SELECT * EXCLUDE (
        transactionid, productcd, card4, card6, p_emaildomain, r_emaildomain,
        m1, m2, m3, m4, m5, m6, m7, m8, m9
    )
    FROM train_transaction
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM numbers UNPIVOT INCLUDE NULLS (score FOR column_name IN (COLUMNS(* EXCLUDE isfraud)))
    WINDOW by_score AS (PARTITION BY column_name ORDER BY score NULLS FIRST)
)
SELECT column_name,
    count(*) - count(score) AS null_count,
    (avg(midrank) FILTER (isfraud = 1) - (sum(isfraud) + 1) / 2) / nullif(sum(1 - isfraud), 0) AS auc,
    greatest(auc, 1 - auc) AS strength
FROM ranked GROUP BY column_name
