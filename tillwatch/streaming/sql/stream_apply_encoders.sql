SELECT DISTINCT transactionid, transactionamt, feed.card1, feed.addr1, p_emaildomain,
    coalesce(domains.code, (SELECT count(*) FROM train_domains)) AS p_emaildomain_code,
    cards.share AS card1_fe,
    pairs.share AS card1_addr1_fe,
    coalesce(cards.mean, -1) AS transactionamt_card1_mean
FROM transaction_feed feed
LEFT JOIN train_domains domains USING (p_emaildomain)
LEFT JOIN train_cards cards ON cards.card1 IS NOT DISTINCT FROM feed.card1
LEFT JOIN train_pairs pairs
    ON pairs.card1 IS NOT DISTINCT FROM feed.card1 AND pairs.addr1 IS NOT DISTINCT FROM feed.addr1
