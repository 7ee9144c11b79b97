-- Sales and margin measures per calendar day that has lines.
WITH lines AS (
    SELECT *, CAST(datetime AS DATE) AS date, strftime(datetime, '%G-W%V') AS week_label
    FROM pos_lines
)
SELECT week_label, date,
    CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
    CAST(COALESCE(SUM(cost_yen), 0) AS DOUBLE) AS cost_yen,
    CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
    CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin,
    CAST(COALESCE(SUM(qty), 0) AS DOUBLE) AS qty,
    CAST(COALESCE(SUM(discount_yen), 0) AS DOUBLE) AS discount_yen
FROM lines
WHERE week_label IS NOT NULL AND date IS NOT NULL
GROUP BY week_label, date
