WITH sized AS (
    SELECT ['entity', 'card1_addr1', 'card1'][1 + grouping(addr1) + grouping(anchor_day)] AS key_name,
        count(*) AS size, sum(isfraud) AS frauds
    FROM labelled GROUP BY card1, ROLLUP (addr1, anchor_day)
)
SELECT key_name,
    CASE WHEN size = 1 THEN 'single' WHEN frauds = 0 THEN 'clean' WHEN frauds = size THEN 'fraud'
        ELSE 'mixed' END AS kind,
    count(*) AS group_count,
    sum(size)::BIGINT AS row_count,
    sum(frauds)::BIGINT AS fraud_count
FROM sized GROUP BY ALL
