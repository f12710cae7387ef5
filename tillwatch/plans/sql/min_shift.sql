SELECT train_label, transactionid,
    coalesce(card2 - min(card2) OVER (), -1) AS card2,
    coalesce(card3 - min(card3) OVER (), -1) AS card3,
    coalesce(card5 - min(card5) OVER (), -1) AS card5,
    coalesce(addr1 - min(addr1) OVER (), -1) AS addr1,
    coalesce(addr2 - min(addr2) OVER (), -1) AS addr2,
    coalesce(dist1 - min(dist1) OVER (), -1) AS dist1,
    coalesce(dist2 - min(dist2) OVER (), -1) AS dist2,
    coalesce(c1 - min(c1) OVER (), -1) AS c1,
    coalesce(c2 - min(c2) OVER (), -1) AS c2,
    coalesce(c3 - min(c3) OVER (), -1) AS c3,
    coalesce(c4 - min(c4) OVER (), -1) AS c4,
    coalesce(c5 - min(c5) OVER (), -1) AS c5,
    coalesce(c6 - min(c6) OVER (), -1) AS c6,
    coalesce(c7 - min(c7) OVER (), -1) AS c7,
    coalesce(c8 - min(c8) OVER (), -1) AS c8,
    coalesce(c9 - min(c9) OVER (), -1) AS c9,
    coalesce(c10 - min(c10) OVER (), -1) AS c10,
    coalesce(c11 - min(c11) OVER (), -1) AS c11,
    coalesce(c12 - min(c12) OVER (), -1) AS c12,
    coalesce(c13 - min(c13) OVER (), -1) AS c13,
    coalesce(c14 - min(c14) OVER (), -1) AS c14,
    coalesce(d1 - min(d1) OVER (), -1) AS d1,
    coalesce(d2 - min(d2) OVER (), -1) AS d2,
    coalesce(d3 - min(d3) OVER (), -1) AS d3,
    coalesce(d4 - min(d4) OVER (), -1) AS d4,
    coalesce(d5 - min(d5) OVER (), -1) AS d5,
    coalesce(d6 - min(d6) OVER (), -1) AS d6,
    coalesce(d7 - min(d7) OVER (), -1) AS d7,
    coalesce(d8 - min(d8) OVER (), -1) AS d8,
    coalesce(d9 - min(d9) OVER (), -1) AS d9,
    coalesce(d10 - min(d10) OVER (), -1) AS d10,
    coalesce(d11 - min(d11) OVER (), -1) AS d11,
    coalesce(d12 - min(d12) OVER (), -1) AS d12,
    coalesce(d13 - min(d13) OVER (), -1) AS d13,
    coalesce(d14 - min(d14) OVER (), -1) AS d14,
    coalesce(d15 - min(d15) OVER (), -1) AS d15
FROM sides
