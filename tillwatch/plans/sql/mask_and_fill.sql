SELECT train_label, transactionid,
    CASE WHEN dist1 <> -1 AND NOT isnan(dist1) THEN dist1 END AS dist1_masked,
    coalesce(dist1_masked, -1) AS dist1_filled,
    coalesce(dist1_masked, 0) AS dist1_zeroed,
    CASE WHEN dist2 <> -1 AND NOT isnan(dist2) THEN dist2 END AS dist2_masked,
    coalesce(dist2_masked, -1) AS dist2_filled,
    coalesce(dist2_masked, 0) AS dist2_zeroed,
    CASE WHEN d4 <> -1 AND NOT isnan(d4) THEN d4 END AS d4_masked,
    coalesce(d4_masked, -1) AS d4_filled,
    coalesce(d4_masked, 0) AS d4_zeroed,
    CASE WHEN d10 <> -1 AND NOT isnan(d10) THEN d10 END AS d10_masked,
    coalesce(d10_masked, -1) AS d10_filled,
    coalesce(d10_masked, 0) AS d10_zeroed,
    CASE WHEN d15 <> -1 AND NOT isnan(d15) THEN d15 END AS d15_masked,
    coalesce(d15_masked, -1) AS d15_filled,
    coalesce(d15_masked, 0) AS d15_zeroed,
    p_emaildomain
FROM sides
