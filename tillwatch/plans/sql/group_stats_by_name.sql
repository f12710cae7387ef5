SELECT card1, column_name,
    count(value) AS value_count,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    median(value) AS median_value,
    stddev_samp(value) AS std_value
FROM sides UNPIVOT INCLUDE NULLS (value FOR column_name IN (transactionamt, dist1, c13, d15))
GROUP BY card1, column_name
