-- Stores of the latest ISO week with their measures, dense-ranked by sales.
WITH lines AS (
    SELECT *, strftime(datetime, '%G-W%V') AS week_label
    FROM pos_lines
),
stores AS (
    SELECT week_label, store,
        CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
        CAST(COALESCE(SUM(cost_yen), 0) AS DOUBLE) AS cost_yen,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin,
        CAST(COALESCE(SUM(qty), 0) AS DOUBLE) AS qty,
        CAST(COALESCE(SUM(discount_yen), 0) AS DOUBLE) AS discount_yen
    FROM lines
    WHERE store IS NOT NULL AND week_label = (SELECT MAX(week_label) FROM lines)
    GROUP BY week_label, store
)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY week_label ORDER BY sales_yen DESC) AS INTEGER) AS sales_rank
FROM stores
