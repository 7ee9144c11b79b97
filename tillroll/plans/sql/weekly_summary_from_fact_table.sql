-- Weekly measures and line counts over the stored fact table, where each line id is stored once.
WITH lines AS (
    SELECT DISTINCT line_id, datetime, store, transaction_id, department, category, product_code, product_name,
        qty, sales_yen, cost_yen, discount_yen, customer_id, is_holiday, holiday_name, loaded_at, source_file,
        strftime(datetime, '%G-W%V') AS week_label
    FROM pos_lines
)
SELECT week_label,
    CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
    CAST(COALESCE(SUM(cost_yen), 0) AS DOUBLE) AS cost_yen,
    CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
    CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin,
    CAST(COALESCE(SUM(qty), 0) AS DOUBLE) AS qty,
    CAST(COALESCE(SUM(discount_yen), 0) AS DOUBLE) AS discount_yen,
    COUNT(line_id) AS lines
FROM lines
WHERE week_label IS NOT NULL
GROUP BY week_label
