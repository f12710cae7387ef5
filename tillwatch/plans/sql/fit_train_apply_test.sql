SELECT transactionid,
    coalesce(domains.code, (SELECT count(*) FROM train_domains)) AS p_emaildomain_code,
    coalesce(pairs.code, (SELECT count(*) FROM train_pairs)) AS card1_addr1_code,
    coalesce(d15 - (SELECT min(d15) FROM train_transaction), -1) AS d15_shifted,
    cards.share AS card1_fe,
    cards.regions AS card1_addr1_ct,
    coalesce(cards.mean, -1) AS transactionamt_card1_mean,
    coalesce(cards.std, -1) AS transactionamt_card1_std
FROM test_transaction t
LEFT JOIN train_domains domains USING (p_emaildomain)
LEFT JOIN train_cards cards ON cards.card1 IS NOT DISTINCT FROM t.card1
LEFT JOIN train_pairs pairs
    ON pairs.card1 IS NOT DISTINCT FROM t.card1 AND pairs.addr1 IS NOT DISTINCT FROM t.addr1
