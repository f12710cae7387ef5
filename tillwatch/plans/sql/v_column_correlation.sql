SELECT v_a, v_b, pair_rows,
    CASE WHEN abs(correlation) < 1e-9 THEN 0 ELSE correlation END AS correlation
FROM v_pairs
