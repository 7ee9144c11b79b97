-- The store table of week 2026-W01 when the lines have it, else of the latest week, with the fell-back flag.
WITH lines AS (
    SELECT *, strftime(datetime, '%G-W%V') AS week_label FROM pos_lines
),
week AS (
    SELECT COALESCE(MAX(week_label) FILTER (WHERE week_label = '2026-W01'), MAX(week_label)) AS week_label,
        COUNT(*) FILTER (WHERE week_label = '2026-W01') = 0 AS fell_back
    FROM lines
),
stores AS (
    SELECT l.week_label, l.store,
        CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
        CAST(COALESCE(SUM(cost_yen), 0) AS DOUBLE) AS cost_yen,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin,
        CAST(COALESCE(SUM(qty), 0) AS DOUBLE) AS qty,
        CAST(COALESCE(SUM(discount_yen), 0) AS DOUBLE) AS discount_yen
    FROM lines l JOIN week w ON l.week_label = w.week_label
    WHERE l.store IS NOT NULL
    GROUP BY l.week_label, l.store
)
SELECT s.*, CAST(DENSE_RANK() OVER (ORDER BY s.sales_yen DESC) AS INTEGER) AS sales_rank, w.fell_back
FROM stores s CROSS JOIN week w
