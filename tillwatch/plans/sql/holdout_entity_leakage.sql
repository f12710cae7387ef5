WITH splits AS (
    SELECT card1, addr1, anchor_day, isfraud,
        unnest(['random', 'time']) AS split_kind,
        unnest([split_bucket >= 8000, dt_m = (SELECT max(dt_m) FROM labelled)]) AS held
    FROM labelled
),
marked AS (
    SELECT *,
        bool_or(NOT held) OVER entity AS seen,
        bool_or(NOT held AND isfraud = 1) OVER entity AS known
    FROM splits WINDOW entity AS (PARTITION BY split_kind, card1, addr1, anchor_day)
)
SELECT split_kind,
    count(*) FILTER (held) AS holdout_rows,
    count(*) FILTER (held AND isfraud = 1) AS holdout_frauds,
    count(*) FILTER (held AND seen) AS seen_rows,
    count(*) FILTER (held AND isfraud = 1 AND known) AS known_frauds
FROM (VALUES ('random'), ('time')) kinds(split_kind) LEFT JOIN marked USING (split_kind)
GROUP BY split_kind
