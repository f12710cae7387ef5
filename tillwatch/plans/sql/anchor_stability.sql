WITH spreads AS (
    SELECT column_name, stddev_samp(value) AS raw, stddev_samp(value - day) AS anchored
    FROM payments UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^d[0-9]+$')))
    GROUP BY column_name, card1, addr1, anchor_day
)
SELECT column_name,
    count(raw) AS entity_count,
    avg(raw) AS raw_spread,
    avg(anchored) AS anchored_spread,
    coalesce(anchored_spread < raw_spread / 2, false) AS steadier
FROM spreads GROUP BY column_name
