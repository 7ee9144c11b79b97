-- Weekly store sales, profit and margin of every ISO week, dense-ranked by sales within the week.
WITH lines AS (
    SELECT *, strftime(datetime, '%G-W%V') AS week_label FROM pos_lines
),
stores AS (
    SELECT week_label, store,
        CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin
    FROM lines
    WHERE store IS NOT NULL AND week_label IS NOT NULL
    GROUP BY week_label, store
)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY week_label ORDER BY sales_yen DESC) AS INTEGER) AS sales_rank
FROM stores
