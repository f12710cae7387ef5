WITH deciding AS (
    SELECT *, count(*) OVER (PARTITION BY transactionid) AS report_count
    FROM (SELECT DISTINCT * FROM label_reports WHERE isfraud IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT transactionid, transactionamt,
    t.isfraud AS first_label,
    coalesce(deciding.isfraud, t.isfraud) AS isfraud,
    report_id,
    coalesce(report_count, 0) AS report_count,
    coalesce(deciding.isfraud <> t.isfraud, false) AS changed
FROM train_transaction t LEFT JOIN deciding USING (transactionid)
