-- Per department and category: exact quartiles of line sales (linear interpolation),
-- the 1.5 x IQR fences, and how many lines fall outside them.
WITH v AS (
    SELECT department, category, CAST(sales_yen AS DOUBLE) AS v
    FROM pos_lines
    WHERE department IS NOT NULL AND category IS NOT NULL AND sales_yen IS NOT NULL
),
q AS (
    SELECT department, category,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, COUNT(*) AS lines
    FROM v
    GROUP BY department, category
),
b AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
)
SELECT b.department, b.category, b.q1, b.q3, b.lower, b.upper, CAST(b.lines AS BIGINT) AS lines,
    CAST(COUNT(*) FILTER (WHERE v.v < b.lower OR v.v > b.upper) AS BIGINT) AS outliers
FROM b
JOIN v ON v.department = b.department AND v.category = b.category
GROUP BY ALL
