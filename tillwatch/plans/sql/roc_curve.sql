WITH flagged AS (
    SELECT DISTINCT transactionamt AS threshold,
        count(*) FILTER (isfraud = 1) OVER (ORDER BY transactionamt DESC) AS true_positives,
        count(*) FILTER (isfraud = 0) OVER (ORDER BY transactionamt DESC) AS false_positives
    FROM train_transaction
)
SELECT *,
    true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
    false_positives / nullif(max(false_positives) OVER (), 0) AS fpr,
    true_positives / (true_positives + false_positives) AS flag_precision
FROM flagged
