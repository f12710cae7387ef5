WITH numbered AS (
    SELECT row_number() OVER (ORDER BY transactiondt, transactionid, train_label) - 1 AS row_no,
        train_label, transactionid, transactiondt, transactionamt, count(*) OVER () AS total
    FROM sides
)
SELECT * EXCLUDE (total) FROM numbered
WHERE row_no IN (1, 2, 3) OR (row_no >= total // 4 AND row_no < 3 * total // 4)
