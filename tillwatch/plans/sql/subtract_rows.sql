SELECT card1, addr1, p_emaildomain FROM test_transaction
EXCEPT
SELECT card1, addr1, p_emaildomain FROM train_transaction
