SELECT train_label, transactionid, paid_at, dt_m, day,
    d4 - day AS d4_anchored, d6 - day AS d6_anchored, d7 - day AS d7_anchored,
    d8 - day AS d8_anchored, d10 - day AS d10_anchored, d11 - day AS d11_anchored,
    d12 - day AS d12_anchored, d13 - day AS d13_anchored, d14 - day AS d14_anchored,
    d15 - day AS d15_anchored,
    round(transactionamt - floor(transactionamt), 3) AS cents,
    coalesce(abs(d1 - d15) > 3, false)::INT AS gap_flag
FROM payments
