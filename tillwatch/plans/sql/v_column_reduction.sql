WITH RECURSIVE links AS (
    SELECT unnest([v_a, v_b]) AS src, unnest([v_b, v_a]) AS dst
    FROM v_pairs WHERE abs(correlation) > 0.75
),
counted AS (SELECT v_number, count(DISTINCT value) AS distinct_count FROM v_cells GROUP BY v_number),
relatives(v_number, relative) AS (
    SELECT v_number, v_number FROM counted
    UNION
    SELECT v_number, dst FROM relatives JOIN links ON src = relative
),
families AS (SELECT v_number, min(relative) AS family_id FROM relatives GROUP BY v_number)
SELECT v_number, family_id, distinct_count,
    row_number() OVER (PARTITION BY family_id ORDER BY distinct_count DESC, v_number) = 1 AS chosen
FROM families JOIN counted USING (v_number)
