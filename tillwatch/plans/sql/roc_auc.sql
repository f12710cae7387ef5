WITH segments AS (
    SELECT unnest(['all', strftime(paid_at, '%Y-%m')]) AS segment, transactionamt AS score, isfraud
    FROM labelled
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM segments WINDOW by_score AS (PARTITION BY segment ORDER BY score)
)
SELECT segment,
    count(*) FILTER (isfraud = 1) AS fraud_count,
    count(*) FILTER (isfraud = 0) AS clean_count,
    (avg(midrank) FILTER (isfraud = 1) - (fraud_count + 1) / 2) / nullif(clean_count, 0) AS auc
FROM (SELECT * FROM ranked UNION ALL BY NAME SELECT 'all' AS segment)
GROUP BY segment
