WITH judged AS (
    SELECT file_name, integers[1] AS id,
        line_text = '' OR regexp_matches(line_text, '^(TransactionID|"TransactionID")(,|$)') AS skipped,
        coalesce(len(fields) = 54 AND id IS NOT NULL, false) AS accepted
    FROM csv_values WHERE kind = 'transaction'
)
SELECT file_name,
    count(*) FILTER (accepted) AS accepted_lines,
    count(*) FILTER (NOT accepted AND NOT skipped) AS rejected_lines,
    count(*) FILTER (skipped) AS skipped_lines,
    min(id) FILTER (accepted) AS min_id,
    max(id) FILTER (accepted) AS max_id
FROM judged GROUP BY file_name
