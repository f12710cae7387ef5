SELECT train_label, transactionid, transactiondt, transactionamt, card1, isfraud
FROM payments WHERE sampled
