WITH nulls AS (
    SELECT column_name,
        avg((num IS NULL AND txt IS NULL)::INT) FILTER (train_label = 1) AS train_null_share,
        avg((num IS NULL AND txt IS NULL)::INT) FILTER (train_label = 0) AS test_null_share
    FROM input_cells GROUP BY column_name
),
counts AS (
    SELECT column_name, num, txt, sum(train_label) AS in_train, sum(1 - train_label) AS in_test
    FROM input_cells WHERE num IS NOT NULL OR txt IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT *,
        in_train / nullif(sum(in_train) OVER (PARTITION BY column_name), 0) AS train_share,
        in_test / nullif(sum(in_test) OVER (PARTITION BY column_name), 0) AS test_share
    FROM counts
),
gaps AS (
    SELECT *, sum(train_share - test_share) OVER (PARTITION BY column_name ORDER BY num) AS gap
    FROM shares
),
measured AS (
    SELECT column_name,
        CASE WHEN count(txt) > 0 THEN sum(abs(train_share - test_share)) / 2 ELSE max(abs(gap)) END
            AS distance,
        sum(test_share * (train_share = 0)::INT) AS unseen_share
    FROM gaps GROUP BY column_name
)
SELECT * FROM nulls LEFT JOIN measured USING (column_name)
