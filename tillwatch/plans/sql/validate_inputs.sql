WITH ids AS (
    SELECT train_label, 'transaction' AS kind, transactionid, card1 FROM sides
    UNION ALL
    SELECT train_label, 'identity', transactionid, NULL FROM identity_rows
),
checked AS (
    SELECT *,
        count(DISTINCT kind) OVER (PARTITION BY train_label, transactionid) = 1 AS unmatched,
        count(DISTINCT train_label) OVER (PARTITION BY kind, transactionid) = 2 AS cross_side
    FROM ids
),
inputs(table_name, train_label, kind, column_count) AS (
    VALUES ('train_transaction', 1, 'transaction', 394), ('train_identity', 1, 'identity', 41),
        ('test_transaction', 0, 'transaction', 393), ('test_identity', 0, 'identity', 41)
)
SELECT table_name,
    count(transactionid) AS row_count,
    column_count,
    count(DISTINCT transactionid) AS id_count,
    row_count - id_count AS repeated_rows,
    count(*) FILTER (unmatched) AS unmatched_rows,
    count(*) FILTER (cross_side) AS cross_side_rows,
    CASE WHEN kind = 'transaction' THEN row_count - count(card1) END AS null_card_rows
FROM inputs LEFT JOIN checked USING (train_label, kind)
GROUP BY table_name, kind, column_count
