WITH RECURSIVE offered(node, group_id) AS (
    SELECT node, [first_id, node] FROM entity_nodes
    UNION
    SELECT dst, group_id
    FROM offered JOIN entity_links ON src = node JOIN entity_nodes target ON target.node = dst
    WHERE group_id < [first_id, dst]
),
members AS (SELECT node, min(group_id) AS leader FROM offered GROUP BY node)
SELECT card1, addr1, anchor_day,
    leader[1] AS group_id,
    count(*) OVER linked AS group_entities,
    (sum(row_count) OVER linked)::BIGINT AS group_rows,
    (sum(fraud_count) OVER linked)::BIGINT AS group_frauds
FROM entity_nodes JOIN members USING (node)
WINDOW linked AS (PARTITION BY leader)
