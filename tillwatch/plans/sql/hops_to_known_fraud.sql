WITH RECURSIVE reached(node, hops, origin) USING KEY (node) AS (
    SELECT node, 0, first_fraud_id FROM entity_nodes WHERE fraud_count > 0
    UNION ALL
    SELECT dst, min(hops) + 1, min(origin)
    FROM reached JOIN entity_links ON src = node
    WHERE dst NOT IN (SELECT node FROM recurring.reached)
    GROUP BY dst
)
SELECT transactionid, hops, origin AS fraud_transactionid
FROM payments p
JOIN entity_nodes e ON e.card1 IS NOT DISTINCT FROM p.card1
    AND e.addr1 IS NOT DISTINCT FROM p.addr1 AND e.anchor_day = p.anchor_day
LEFT JOIN reached USING (node)
WHERE train_label = 0
