SELECT transactionid, transactiondt, transactionamt, productcd, card1, card4, card6, addr1,
    dist1, p_emaildomain, r_emaildomain, c1, d1, d8, d9, m1, m2, m3, m4, m5, m6, m7, m8, m9,
    v1, v127, v320, isfraud, id_01, id_02, id_11, id_12, id_15, id_16, id_23, id_24, id_27,
    id_28, id_29, id_30, id_31, id_33, id_34, id_35, id_36, id_37, id_38, devicetype,
    deviceinfo
FROM joined WHERE train_label = 1
