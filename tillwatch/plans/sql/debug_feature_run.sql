WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY deviceinfo) AS device_rows FROM joined WHERE sampled
)
SELECT train_label, transactionid, isfraud,
    dense_rank() OVER (ORDER BY deviceinfo IS NULL, device_rows DESC, deviceinfo) - 1 AS deviceinfo,
    coalesce(id_01 - min(id_01) OVER (), -1) AS id_01,
    count(*) OVER (PARTITION BY card1) / count(*) OVER () AS card1_fe,
    count(*) OVER (PARTITION BY card1, addr1) / count(*) OVER () AS card1_addr1_fe,
    coalesce(avg(nullif(transactionamt, -1)) OVER (PARTITION BY card1), -1)
        AS transactionamt_card1_mean
FROM kept
