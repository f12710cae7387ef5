WITH rated AS (
    SELECT transactionid, isfraud, split_bucket,
        avg(known) OVER (PARTITION BY card1, addr1, anchor_day) AS entity_rate,
        avg(known) OVER (PARTITION BY card1) AS card_rate,
        coalesce(entity_rate, card_rate, avg(known) OVER (), 0) AS score
    FROM (SELECT *, CASE WHEN split_bucket < 8000 THEN isfraud END AS known FROM labelled)
),
ranked AS (
    SELECT *, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS midrank
    FROM rated WHERE split_bucket >= 8000
)
SELECT transactionid, isfraud, score,
    CASE WHEN entity_rate IS NOT NULL THEN 'entity' WHEN card_rate IS NOT NULL THEN 'card'
        ELSE 'all' END AS basis,
    (
        SELECT (avg(midrank) FILTER (isfraud = 1) - (sum(isfraud) + 1) / 2)
            / nullif(sum(1 - isfraud), 0)
        FROM ranked
    ) AS auc
FROM ranked
