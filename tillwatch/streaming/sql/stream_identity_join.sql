SELECT transactionid, transactiondt, transactionamt, card1,
    transactionid IN (SELECT transactionid FROM test_identity) AS has_identity,
    id_02, devicetype, deviceinfo
FROM joined WHERE train_label = 0
