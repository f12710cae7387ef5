SELECT train_label, transactionid,
    count(DISTINCT p_emaildomain) OVER by_uid AS uid_p_emaildomain_ct,
    count(DISTINCT dist1) OVER by_uid AS uid_dist1_ct,
    count(DISTINCT c13) OVER by_uid AS uid_c13_ct,
    count(DISTINCT v127) OVER by_uid AS uid_v127_ct,
    count(DISTINCT v136) OVER by_uid AS uid_v136_ct,
    count(DISTINCT v307) OVER by_uid AS uid_v307_ct,
    count(DISTINCT v309) OVER by_uid AS uid_v309_ct,
    count(DISTINCT v314) OVER by_uid AS uid_v314_ct,
    count(DISTINCT v320) OVER by_uid AS uid_v320_ct
FROM payments
WINDOW by_uid AS (PARTITION BY card1, addr1, anchor_day)
