SELECT card1, row_count,
    row_count / sum(row_count) OVER () AS share,
    row_number() OVER ranked AS frequency_rank,
    sum(row_count) OVER ranked / sum(row_count) OVER () AS cumulative_share
FROM (SELECT card1, count(*) AS row_count FROM sides GROUP BY card1)
WINDOW ranked AS (ORDER BY row_count DESC, card1 NULLS FIRST)
