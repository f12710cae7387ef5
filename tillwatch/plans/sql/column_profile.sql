WITH declared AS (
    SELECT 'train_transaction' AS table_name, *, row_number() OVER () AS column_no
    FROM (DESCRIBE train_transaction)
    UNION ALL
    SELECT 'train_identity' AS table_name, *, row_number() OVER () AS column_no
    FROM (DESCRIBE train_identity)
    UNION ALL
    SELECT 'test_transaction' AS table_name, *, row_number() OVER () AS column_no
    FROM (DESCRIBE test_transaction)
    UNION ALL
    SELECT 'test_identity' AS table_name, *, row_number() OVER () AS column_no
    FROM (DESCRIBE test_identity)
),
cells AS (
    SELECT 'train_transaction' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM train_transaction)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'train_identity' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM train_identity)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'test_transaction' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM test_transaction)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'test_identity' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM test_identity)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, declared.column_name, column_no::INT AS column_no,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        ELSE lower(column_type) END AS data_type,
    count(cells.column_name) AS row_count,
    row_count - count(value) AS null_count,
    min(try_cast(value AS DOUBLE)) FILTER (column_type <> 'VARCHAR') AS min_value,
    max(try_cast(value AS DOUBLE)) FILTER (column_type <> 'VARCHAR') AS max_value
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, declared.column_name, column_no, column_type
