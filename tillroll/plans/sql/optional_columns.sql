-- Weekly measures of lines read without their discount and transaction-id columns:
-- the discount counts as zero.
WITH lines AS (
    SELECT *, strftime(datetime, '%G-W%V') AS week_label
    FROM pos_lines
)
SELECT week_label,
    CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
    CAST(COALESCE(SUM(cost_yen), 0) AS DOUBLE) AS cost_yen,
    CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
    CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin,
    CAST(COALESCE(SUM(qty), 0) AS DOUBLE) AS qty,
    CAST(0 AS DOUBLE) AS discount_yen
FROM lines
WHERE week_label IS NOT NULL
GROUP BY week_label
