WITH counted AS (
    SELECT transactionid, isfraud, count(*) OVER (PARTITION BY isfraud) AS class_rows
    FROM labelled WHERE split_bucket < 8000
)
SELECT *, max(class_rows) OVER () / class_rows AS weight FROM counted
