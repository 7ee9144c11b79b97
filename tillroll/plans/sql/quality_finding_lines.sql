-- One row per line and quality rule that it breaks.
WITH marked AS (
    SELECT *, COUNT(*) OVER (PARTITION BY transaction_id, datetime, product_code) AS copies FROM pos_lines
), broken AS (
    SELECT UNNEST([
        CASE WHEN datetime IS NULL THEN 'datetime_parse_failed' END, CASE WHEN datetime IS NULL THEN 'missing_datetime' END,
        CASE WHEN store IS NULL THEN 'missing_store' END, CASE WHEN department IS NULL THEN 'missing_department' END,
        CASE WHEN category IS NULL THEN 'missing_category' END, CASE WHEN qty IS NULL THEN 'missing_qty' END,
        CASE WHEN sales_yen IS NULL THEN 'missing_sales_yen' END, CASE WHEN cost_yen IS NULL THEN 'missing_cost_yen' END,
        CASE WHEN qty < 0 THEN 'negative_qty' END, CASE WHEN sales_yen < 0 THEN 'negative_sales_yen' END,
        CASE WHEN cost_yen < 0 THEN 'negative_cost_yen' END, CASE WHEN discount_yen < 0 THEN 'negative_discount_yen' END,
        CASE WHEN cost_yen > sales_yen THEN 'cost_gt_sales' END, CASE WHEN copies > 1 THEN 'possible_duplicates' END
    ]) AS "check", * FROM marked
)
SELECT "check", line_id, source_file, loaded_at, datetime, store, transaction_id, product_code, qty, sales_yen, cost_yen,
    discount_yen
FROM broken WHERE "check" IS NOT NULL
