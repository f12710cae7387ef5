SELECT train_label, transactionid,
    coalesce(median(nullif(transactionamt, -1)) OVER by_card, -1) AS transactionamt_card1_median,
    coalesce(median(nullif(transactionamt, -1)) OVER by_uid, -1) AS transactionamt_uid_median,
    coalesce(median(nullif(d9, -1)) OVER by_card, -1) AS d9_card1_median,
    coalesce(median(nullif(d9, -1)) OVER by_uid, -1) AS d9_uid_median,
    coalesce(median(nullif(d11, -1)) OVER by_card, -1) AS d11_card1_median,
    coalesce(median(nullif(d11, -1)) OVER by_uid, -1) AS d11_uid_median
FROM payments
WINDOW by_card AS (PARTITION BY card1), by_uid AS (PARTITION BY card1, addr1, anchor_day)
