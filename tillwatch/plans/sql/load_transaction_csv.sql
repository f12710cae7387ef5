SELECT file_name,
    integers[1] AS transactionid, integers[2] AS transactiondt, doubles[3] AS transactionamt,
    texts[4] AS productcd, integers[5] AS card1, doubles[6] AS card2, doubles[7] AS card3,
    texts[8] AS card4, doubles[9] AS card5, texts[10] AS card6, doubles[11] AS addr1,
    doubles[12] AS addr2, doubles[13] AS dist1, doubles[14] AS dist2,
    texts[15] AS p_emaildomain, texts[16] AS r_emaildomain, doubles[17] AS c1,
    doubles[18] AS c2, doubles[19] AS c3, doubles[20] AS c4, doubles[21] AS c5,
    doubles[22] AS c6, doubles[23] AS c7, doubles[24] AS c8, doubles[25] AS c9,
    doubles[26] AS c10, doubles[27] AS c11, doubles[28] AS c12, doubles[29] AS c13,
    doubles[30] AS c14, doubles[31] AS d1, doubles[32] AS d2, doubles[33] AS d3,
    doubles[34] AS d4, doubles[35] AS d5, doubles[36] AS d6, doubles[37] AS d7,
    doubles[38] AS d8, doubles[39] AS d9, doubles[40] AS d10, doubles[41] AS d11,
    doubles[42] AS d12, doubles[43] AS d13, doubles[44] AS d14, doubles[45] AS d15,
    texts[46] AS m1, texts[47] AS m2, texts[48] AS m3, texts[49] AS m4, texts[50] AS m5,
    texts[51] AS m6, texts[52] AS m7, texts[53] AS m8, texts[54] AS m9
FROM csv_values
WHERE kind = 'transaction' AND len(fields) = 54 AND integers[1] IS NOT NULL
