-- Each line once, with store, product and holiday taken from the masters, and the required columns still missing.
WITH near AS (
    SELECT lower(regexp_replace(store, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g')) AS plain, MIN(store) AS store
    FROM store_master GROUP BY plain
), repaired AS (
    SELECT DISTINCT l.* REPLACE (
        COALESCE(e.store, n.store, l.store) AS store,
        CASE WHEN p.product_code IS NULL THEN l.department ELSE p.department END AS department,
        CASE WHEN p.product_code IS NULL THEN l.category ELSE p.category END AS category,
        CASE WHEN p.product_code IS NULL THEN l.product_name ELSE p.product_name END AS product_name,
        CAST(COALESCE(h.is_holiday, 0) AS INT) AS is_holiday, h.holiday_name AS holiday_name)
    FROM pos_lines l
    LEFT JOIN store_master e ON e.store = l.store
    LEFT JOIN near n ON n.plain = lower(regexp_replace(l.store, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g'))
    LEFT JOIN product_master p ON p.product_code = l.product_code
    LEFT JOIN holiday_calendar h ON h.date = CAST(l.datetime AS DATE)
)
SELECT *, concat_ws(',', CASE WHEN datetime IS NULL THEN 'datetime' END, CASE WHEN store IS NULL THEN 'store' END,
    CASE WHEN department IS NULL THEN 'department' END, CASE WHEN category IS NULL THEN 'category' END,
    CASE WHEN qty IS NULL THEN 'qty' END, CASE WHEN sales_yen IS NULL THEN 'sales_yen' END,
    CASE WHEN cost_yen IS NULL THEN 'cost_yen' END) AS missing
FROM repaired
