-- Weekly measures with display strings: yen rounded half away from zero with thousands separators
-- ('-¥1,234' when negative), margin as a percentage with two decimals, quantity like yen without the sign.
WITH weekly AS (
    SELECT strftime(datetime, '%G-W%V') AS week_label,
        CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
        CAST(COALESCE(SUM(cost_yen), 0) AS DOUBLE) AS cost_yen,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin,
        CAST(COALESCE(SUM(qty), 0) AS DOUBLE) AS qty,
        CAST(COALESCE(SUM(discount_yen), 0) AS DOUBLE) AS discount_yen
    FROM pos_lines
    WHERE datetime IS NOT NULL
    GROUP BY 1
)
SELECT *,
    CASE WHEN round(sales_yen) < 0 THEN '-' ELSE '' END || '¥' || format('{:,}', CAST(abs(round(sales_yen)) AS BIGINT)) AS sales_yen_display,
    CASE WHEN round(cost_yen) < 0 THEN '-' ELSE '' END || '¥' || format('{:,}', CAST(abs(round(cost_yen)) AS BIGINT)) AS cost_yen_display,
    CASE WHEN round(gross_profit) < 0 THEN '-' ELSE '' END || '¥' || format('{:,}', CAST(abs(round(gross_profit)) AS BIGINT)) AS gross_profit_display,
    format('{:.2f}', round(gross_margin * 100, 2)) || '%' AS gross_margin_display,
    CASE WHEN round(qty) < 0 THEN '-' ELSE '' END || format('{:,}', CAST(abs(round(qty)) AS BIGINT)) AS qty_display,
    CASE WHEN round(discount_yen) < 0 THEN '-' ELSE '' END || '¥' || format('{:,}', CAST(abs(round(discount_yen)) AS BIGINT)) AS discount_yen_display
FROM weekly
