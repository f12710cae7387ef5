WITH patterns AS (
    SELECT name[2:]::INT AS v_number,
        count(*) - count(value) AS null_count,
        list(transactionid ORDER BY transactionid) FILTER (value IS NULL) AS null_rows
    FROM train_transaction UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^v[0-9]+$')))
    GROUP BY name
)
SELECT v_number, null_count,
    min(v_number) OVER (PARTITION BY null_rows) AS group_id,
    (count(*) OVER (PARTITION BY null_rows))::INT AS group_size
FROM patterns
