SELECT train_label, transactionid, transactiondt, transactionamt, card1,
    record.transactionid IS NOT NULL AS has_identity,
    record.* EXCLUDE (train_label, transactionid)
FROM sides LEFT JOIN identity_rows record USING (train_label, transactionid)
