-- Per ISO week: lines and sales loaded at or after the Monday that ends the week, and their shares.
WITH lines AS (
    SELECT *, strftime(datetime, '%G-W%V') AS week_label,
        loaded_at >= CAST(date_trunc('week', datetime) AS DATE) + INTERVAL 7 DAY AS late
    FROM pos_lines
    WHERE datetime IS NOT NULL
)
SELECT week_label, CAST(COUNT(*) AS BIGINT) AS lines,
    CAST(COUNT(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
    COUNT(*) FILTER (WHERE late) / COUNT(*) AS late_line_share,
    CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
    CAST(COALESCE(SUM(sales_yen) FILTER (WHERE late), 0) AS DOUBLE) AS late_sales_yen,
    CAST(COALESCE(SUM(sales_yen) FILTER (WHERE late), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS late_sales_share,
    MAX(loaded_at) AS last_loaded_at
FROM lines
GROUP BY week_label
