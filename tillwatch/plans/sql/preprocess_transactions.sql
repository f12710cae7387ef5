SELECT transactionid, transactiondt, transactionamt,
    codes['productcd'] AS productcd,
    coalesce(card1 - min(card1) OVER (), -1)::DOUBLE AS card1,
    coalesce(card2 - min(card2) OVER (), -1) AS card2,
    coalesce(card3 - min(card3) OVER (), -1) AS card3,
    codes['card4'] AS card4,
    coalesce(card5 - min(card5) OVER (), -1) AS card5,
    codes['card6'] AS card6,
    coalesce(addr1 - min(addr1) OVER (), -1) AS addr1,
    coalesce(addr2 - min(addr2) OVER (), -1) AS addr2,
    coalesce(dist1 - min(dist1) OVER (), -1) AS dist1,
    coalesce(dist2 - min(dist2) OVER (), -1) AS dist2,
    codes['p_emaildomain'] AS p_emaildomain,
    codes['r_emaildomain'] AS r_emaildomain,
    coalesce(c1 - min(c1) OVER (), -1) AS c1,
    coalesce(c13 - min(c13) OVER (), -1) AS c13,
    coalesce(d1 - min(d1) OVER (), -1) AS d1,
    coalesce(d2 - min(d2) OVER (), -1) AS d2,
    coalesce(d3 - min(d3) OVER (), -1) AS d3,
    coalesce(d4 - day - min(d4 - day) OVER (), -1) AS d4,
    coalesce(d5 - min(d5) OVER (), -1) AS d5,
    coalesce(d6 - day - min(d6 - day) OVER (), -1) AS d6,
    coalesce(d7 - day - min(d7 - day) OVER (), -1) AS d7,
    coalesce(d8 - day - min(d8 - day) OVER (), -1) AS d8,
    coalesce(d9 - min(d9) OVER (), -1) AS d9,
    coalesce(d10 - day - min(d10 - day) OVER (), -1) AS d10,
    coalesce(d11 - day - min(d11 - day) OVER (), -1) AS d11,
    coalesce(d12 - day - min(d12 - day) OVER (), -1) AS d12,
    coalesce(d13 - day - min(d13 - day) OVER (), -1) AS d13,
    coalesce(d14 - day - min(d14 - day) OVER (), -1) AS d14,
    coalesce(d15 - day - min(d15 - day) OVER (), -1) AS d15,
    codes['m1'] AS m1,
    codes['m4'] AS m4,
    coalesce(v1 - min(v1) OVER (), -1) AS v1,
    coalesce(v127 - min(v127) OVER (), -1) AS v127,
    coalesce(v305 - min(v305) OVER (), -1) AS v305,
    coalesce(v320 - min(v320) OVER (), -1) AS v320,
    coalesce(id_01 - min(id_01) OVER (), -1) AS id_01,
    coalesce(id_02 - min(id_02) OVER (), -1) AS id_02,
    codes['id_12'] AS id_12,
    coalesce(id_14 - min(id_14) OVER (), -1) AS id_14,
    coalesce(id_24 - min(id_24) OVER (), -1) AS id_24,
    codes['id_30'] AS id_30,
    codes['id_31'] AS id_31,
    codes['id_33'] AS id_33,
    codes['devicetype'] AS devicetype,
    codes['deviceinfo'] AS deviceinfo,
    train_label
FROM joined JOIN coded USING (train_label, transactionid)
