SELECT transactionid, isfraud, split_bucket,
    CASE WHEN split_bucket < 8000 THEN 'train' ELSE 'holdout' END AS piece
FROM labelled
