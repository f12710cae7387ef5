SELECT train_label, transactionid,
    codes['productcd'] AS productcd,
    codes['card4'] AS card4,
    codes['card6'] AS card6,
    codes['p_emaildomain'] AS p_emaildomain,
    codes['r_emaildomain'] AS r_emaildomain,
    codes['m1'] AS m1,
    codes['m2'] AS m2,
    codes['m3'] AS m3,
    codes['m4'] AS m4,
    codes['m5'] AS m5,
    codes['m6'] AS m6,
    codes['m7'] AS m7,
    codes['m8'] AS m8,
    codes['m9'] AS m9
FROM coded
