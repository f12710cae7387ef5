SELECT train_label, transactionid,
    count(*) OVER one_day AS rows_1d,
    count(*) OVER thirty_days AS rows_30d,
    avg(transactionamt) OVER thirty_days AS amount_mean_30d,
    count(DISTINCT addr1) OVER one_day AS addr_count_1d
FROM sides
WINDOW one_day AS (
    PARTITION BY card1 ORDER BY transactiondt RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING
), thirty_days AS (
    PARTITION BY card1 ORDER BY transactiondt RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING
)
