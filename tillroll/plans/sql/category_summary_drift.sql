-- Week-over-week change of sales and margin per ISO week, department and category; the previous
-- week is the one whose Monday is seven days earlier, and a missing week gives nulls.
WITH weekly AS (
    SELECT strftime(datetime, '%G-W%V') AS week_label, department, category,
        CAST(date_trunc('week', MIN(datetime)) AS DATE) AS monday,
        CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin
    FROM pos_lines
    WHERE department IS NOT NULL AND category IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
)
SELECT w.week_label, w.department, w.category, w.sales_yen, w.gross_margin,
    p.sales_yen AS prev_sales_yen,
    w.sales_yen - p.sales_yen AS sales_change,
    (w.sales_yen - p.sales_yen) / NULLIF(p.sales_yen, 0) AS sales_change_ratio,
    w.gross_margin - p.gross_margin AS margin_change
FROM weekly w
LEFT JOIN weekly p ON p.monday = w.monday - INTERVAL 7 DAY AND p.department = w.department AND p.category = w.category
