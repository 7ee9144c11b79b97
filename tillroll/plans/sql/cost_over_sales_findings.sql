-- Quality findings of the cost-over-sales rule over every POS line, with the library's note and action wording.
WITH src AS (
    SELECT * FROM pos_lines
),
c AS (
    SELECT COUNT(*) AS n_rows,
        COUNT(*) FILTER (WHERE datetime IS NULL) AS n_datetime_null,
        COUNT(*) FILTER (WHERE datetime IS NULL) AS n_missing_datetime,
        COUNT(*) FILTER (WHERE store IS NULL) AS n_missing_store,
        COUNT(*) FILTER (WHERE department IS NULL) AS n_missing_department,
        COUNT(*) FILTER (WHERE category IS NULL) AS n_missing_category,
        COUNT(*) FILTER (WHERE qty IS NULL) AS n_missing_qty,
        COUNT(*) FILTER (WHERE sales_yen IS NULL) AS n_missing_sales_yen,
        COUNT(*) FILTER (WHERE cost_yen IS NULL) AS n_missing_cost_yen,
        COUNT(*) FILTER (WHERE qty < 0) AS n_negative_qty,
        COUNT(*) FILTER (WHERE sales_yen < 0) AS n_negative_sales_yen,
        COUNT(*) FILTER (WHERE cost_yen < 0) AS n_negative_cost_yen,
        COUNT(*) FILTER (WHERE discount_yen < 0) AS n_negative_discount_yen,
        COUNT(*) FILTER (WHERE cost_yen > sales_yen) AS n_cost_gt_sales
    FROM src
),
d AS (
    SELECT COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS dups
    FROM (SELECT COUNT(*) AS n FROM src GROUP BY transaction_id, datetime, product_code)
),
f (severity, "check", count, note, action, rule) AS (
    SELECT CASE WHEN n_datetime_null = n_rows THEN 'ERROR' ELSE 'WARN' END, 'datetime_parse_failed', n_datetime_null, 'These lines belong to no week and are missing from every weekly total.', 'Look at the sold_at text of these rows in their source file and have the store send them again.', 1 FROM c
    UNION ALL SELECT 'WARN', 'missing_datetime', n_missing_datetime, 'datetime is empty on these lines; totals by or of datetime come out too low.', 'Complete them from the masters or the receipt before the report goes out.', 2 FROM c
    UNION ALL SELECT 'WARN', 'missing_store', n_missing_store, 'store is empty on these lines; totals by or of store come out too low.', 'Complete them from the masters or the receipt before the report goes out.', 3 FROM c
    UNION ALL SELECT 'WARN', 'missing_department', n_missing_department, 'department is empty on these lines; totals by or of department come out too low.', 'Complete them from the masters or the receipt before the report goes out.', 4 FROM c
    UNION ALL SELECT 'WARN', 'missing_category', n_missing_category, 'category is empty on these lines; totals by or of category come out too low.', 'Complete them from the masters or the receipt before the report goes out.', 5 FROM c
    UNION ALL SELECT 'WARN', 'missing_qty', n_missing_qty, 'qty is empty on these lines; totals by or of qty come out too low.', 'Complete them from the masters or the receipt before the report goes out.', 6 FROM c
    UNION ALL SELECT 'WARN', 'missing_sales_yen', n_missing_sales_yen, 'sales_yen is empty on these lines; totals by or of sales_yen come out too low.', 'Complete them from the masters or the receipt before the report goes out.', 7 FROM c
    UNION ALL SELECT 'WARN', 'missing_cost_yen', n_missing_cost_yen, 'cost_yen is empty on these lines; totals by or of cost_yen come out too low.', 'Complete them from the masters or the receipt before the report goes out.', 8 FROM c
    UNION ALL SELECT 'WARN', 'negative_qty', n_negative_qty, 'qty is below zero on these lines, which lowers the totals.', 'Compare the count with the returns desk; more than usual points to a faulty register.', 9 FROM c
    UNION ALL SELECT 'WARN', 'negative_sales_yen', n_negative_sales_yen, 'sales_yen is below zero on these lines, which lowers the totals.', 'Compare the count with the returns desk; more than usual points to a faulty register.', 10 FROM c
    UNION ALL SELECT 'WARN', 'negative_cost_yen', n_negative_cost_yen, 'cost_yen is below zero on these lines, which lowers the totals.', 'Compare the count with the returns desk; more than usual points to a faulty register.', 11 FROM c
    UNION ALL SELECT 'WARN', 'negative_discount_yen', n_negative_discount_yen, 'discount_yen is below zero on these lines, which lowers the totals.', 'Compare the count with the returns desk; more than usual points to a faulty register.', 12 FROM c
    UNION ALL SELECT 'WARN', 'cost_gt_sales', n_cost_gt_sales, 'These lines sold at a loss and pull the margin down.', 'Look for clearance sales first, then for a cost entered per case instead of per piece.', 13 FROM c
    UNION ALL SELECT 'INFO', 'possible_duplicates', dups, 'The same product stands more than once on a receipt; some of it may be counted twice.', 'See whether a source file was loaded a second time.', 14 FROM d
),
fired AS (
    SELECT * FROM f WHERE count > 0
),
findings AS (
    SELECT severity, "check", CAST(count AS BIGINT) AS count, note, action,
        CAST(ROW_NUMBER() OVER (ORDER BY rule) AS INTEGER) AS position
    FROM fired
    UNION ALL
    SELECT 'INFO', 'ok', CAST(0 AS BIGINT), 'No finding.', '', 1
    WHERE NOT EXISTS (SELECT 1 FROM fired)
)
SELECT severity, "check", count, note, action FROM findings WHERE "check" = 'cost_gt_sales'
