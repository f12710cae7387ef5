SELECT COLUMNS('^[^v]') FROM train_transaction ORDER BY transactiondt, transactionid LIMIT 100
