WITH lines AS (SELECT * FROM csv_values WHERE kind = 'transaction'),
headers AS (
    SELECT DISTINCT file_name, fields AS names FROM lines WHERE line_text = header AND header <> ''
),
header_fields AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM headers
),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no,
        unnest(fields) AS field, unnest(integers) AS whole
    FROM lines JOIN headers USING (file_name)
    WHERE line_text NOT IN ('', header) AND len(fields) = len(names)
)
SELECT file_name, header_fields.column_no, column_name,
    CASE
        WHEN bool_and(try_cast(whole AS INT) IS NOT NULL) FILTER (field <> '') THEN 'int'
        WHEN bool_and(whole IS NOT NULL) FILTER (field <> '') THEN 'bigint'
        WHEN bool_and(
            regexp_full_match(field, ' *(NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')
        ) FILTER (field <> '') THEN 'double'
        ELSE 'string'
    END AS data_type,
    count(*) FILTER (field = '') AS empty_count
FROM header_fields LEFT JOIN cells USING (file_name, column_no)
GROUP BY ALL
