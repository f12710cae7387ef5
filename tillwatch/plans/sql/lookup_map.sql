SELECT train_label, transactionid,
    CASE WHEN p.emaildomain IS NULL THEN p_emaildomain ELSE p.provider END AS p_provider,
    CASE WHEN r.emaildomain IS NULL THEN r_emaildomain ELSE r.provider END AS r_provider
FROM sides
LEFT JOIN domain_groups p ON p.emaildomain = p_emaildomain
LEFT JOIN domain_groups r ON r.emaildomain = r_emaildomain
