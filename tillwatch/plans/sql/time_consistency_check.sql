WITH first_month AS (SELECT * FROM input_cells WHERE train_label = 1 AND dt_m = (SELECT min(dt_m) FROM labelled)),
last_month AS (SELECT * FROM input_cells WHERE train_label = 1 AND dt_m = (SELECT max(dt_m) FROM labelled)),
rates AS (SELECT column_name, num, txt, sum(isfraud) / count(*) AS rate FROM first_month GROUP BY ALL),
scored AS (
    SELECT cell.column_name, period, isfraud,
        coalesce(rate, (SELECT sum(isfraud) / count(*) FROM first_month)) AS score
    FROM (SELECT 'first' AS period, * FROM first_month UNION ALL SELECT 'last', * FROM last_month) cell
    LEFT JOIN rates ON rates.column_name = cell.column_name
        AND rates.num IS NOT DISTINCT FROM cell.num AND rates.txt IS NOT DISTINCT FROM cell.txt
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM scored WINDOW by_score AS (PARTITION BY column_name, period ORDER BY score)
),
areas AS (
    SELECT column_name, period,
        (sum(midrank * isfraud) - sum(isfraud) * (sum(isfraud) + 1) / 2)
            / nullif(sum(isfraud) * sum(1 - isfraud), 0) AS auc
    FROM ranked GROUP BY ALL
)
SELECT column_name,
    max(auc) FILTER (period = 'first') AS first_auc,
    max(auc) FILTER (period = 'last') AS last_auc,
    coalesce(last_auc < 0.5, false) AS failed
FROM areas GROUP BY column_name
