SELECT train_label, transactionid AS txn_id, transactiondt AS dt, transactionamt::FLOAT AS amt,
    productcd, card1, card2::FLOAT AS card2, card3::FLOAT AS card3, card4,
    card5::FLOAT AS card5, card6, addr1::FLOAT AS addr1, addr2::FLOAT AS addr2,
    dist1::FLOAT AS dist1, dist2::FLOAT AS dist2, p_emaildomain, r_emaildomain, c1::FLOAT AS c1,
    c13::FLOAT AS c13, d1::FLOAT AS d1, d2::FLOAT AS d2, d3::FLOAT AS d3, d4::FLOAT AS d4,
    d5::FLOAT AS d5, d6::FLOAT AS d6, d7::FLOAT AS d7, d8::FLOAT AS d8, d9::FLOAT AS d9,
    d10::FLOAT AS d10, d11::FLOAT AS d11, d12::FLOAT AS d12, d13::FLOAT AS d13,
    d14::FLOAT AS d14, d15::FLOAT AS d15, m1, m2, m3, m4, m5, m6, m7, m8, m9, v1::FLOAT AS v1,
    v127::FLOAT AS v127, v305::FLOAT AS v305, v307::FLOAT AS v307, v320::FLOAT AS v320
FROM sides
