SELECT train_label, transactionid,
    CASE card6 WHEN 'deferred' THEN 'credit' WHEN 'prepaid' THEN 'debit' ELSE card6 END AS card6,
    CASE dist1 WHEN -1 THEN 0 ELSE dist1 END AS dist1,
    CASE m1 WHEN 'T' THEN 'match' WHEN 'F' THEN 'mismatch' ELSE m1 END AS m1,
    CASE m2 WHEN 'T' THEN 'match' WHEN 'F' THEN 'mismatch' ELSE m2 END AS m2,
    CASE m3 WHEN 'T' THEN 'match' WHEN 'F' THEN 'mismatch' ELSE m3 END AS m3,
    CASE m4 WHEN 'T' THEN 'match' WHEN 'F' THEN 'mismatch' ELSE m4 END AS m4,
    CASE m5 WHEN 'T' THEN 'match' WHEN 'F' THEN 'mismatch' ELSE m5 END AS m5,
    CASE m6 WHEN 'T' THEN 'match' WHEN 'F' THEN 'mismatch' ELSE m6 END AS m6,
    CASE m7 WHEN 'T' THEN 'match' WHEN 'F' THEN 'mismatch' ELSE m7 END AS m7,
    CASE m8 WHEN 'T' THEN 'match' WHEN 'F' THEN 'mismatch' ELSE m8 END AS m8,
    CASE m9 WHEN 'T' THEN 'match' WHEN 'F' THEN 'mismatch' ELSE m9 END AS m9
FROM sides
