WITH rounded AS (
    SELECT train_label, transactionid,
        card1::FLOAT::DOUBLE AS card1,
        addr1::FLOAT::DOUBLE AS addr1,
        transactiondt::FLOAT::DOUBLE / 86400 AS day,
        transactionamt::FLOAT::DOUBLE AS amount,
        d1::FLOAT::DOUBLE AS d1,
        d15::FLOAT::DOUBLE - day AS d15
    FROM sides
),
shifted AS (
    SELECT * EXCLUDE (card1, addr1, d1, d15),
        (card1 - min(card1) OVER ())::FLOAT AS card1,
        (addr1 - min(addr1) OVER ())::FLOAT AS addr1,
        amount - floor(amount) AS cents,
        coalesce((d1 - min(d1) OVER ())::FLOAT::DOUBLE, -1) AS d1,
        (d15 - min(d15) OVER ())::FLOAT::DOUBLE AS d15
    FROM rounded
)
SELECT train_label, transactionid, day, cents, d1, coalesce(d15, 0) AS d15,
    CASE WHEN bool_or(d15 IS NULL) OVER uid THEN -1 ELSE avg(d15) OVER uid END
        ::FLOAT::DOUBLE AS d15_uid_mean,
    CASE WHEN bool_or(d15 IS NULL) OVER uid THEN -1 ELSE coalesce(stddev_samp(d15) OVER uid, -1) END
        ::FLOAT::DOUBLE AS d15_uid_std,
    count(DISTINCT cents) OVER uid AS uid_cents_ct,
    (d15 IS NULL OR abs(d1 - d15) > 3)::INT AS outsider15
FROM shifted
WINDOW uid AS (PARTITION BY card1, addr1, floor(day - d1))
