-- The change of each week's margin, split by category into its own margin and its share of sales.
WITH sums AS (
    SELECT CAST(date_trunc('week', datetime) AS DATE) AS monday, department, category,
        COALESCE(SUM(sales_yen), 0)::DOUBLE AS s, COALESCE(SUM(sales_yen - cost_yen), 0)::DOUBLE AS p
    FROM pos_lines WHERE datetime IS NOT NULL AND department IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT monday, SUM(s) AS s, SUM(p) AS p FROM sums GROUP BY monday
), compared AS (
    SELECT b.monday, a.monday AS earlier, b.s AS s1_all, b.p AS p1_all, a.s AS s0_all, a.p AS p0_all
    FROM weeks b JOIN weeks a ON a.monday = b.monday - 7
), pairs AS (
    SELECT DISTINCT c.*, department, category FROM compared c JOIN sums ON sums.monday IN (c.monday, c.earlier)
), x AS (
    SELECT q.*, COALESCE(n.s, 0) AS s1, COALESCE(n.p, 0) AS p1, COALESCE(o.s, 0) AS s0, COALESCE(o.p, 0) AS p0
    FROM pairs q
    LEFT JOIN sums n ON n.monday = q.monday AND n.department = q.department AND n.category = q.category
    LEFT JOIN sums o ON o.monday = q.earlier AND o.department = q.department AND o.category = q.category
)
SELECT strftime(monday, '%G-W%V') AS week_label, department, category, s1 AS sales_yen, s0 AS prev_sales_yen,
    p1 AS gross_profit, p0 AS prev_gross_profit,
    CASE WHEN s0_all = 0 OR s1_all = 0 THEN NULL WHEN s0 = 0 OR s1 = 0 THEN 0
        ELSE s1 / s1_all * (p1 / s1 - p0 / s0) END AS margin_effect,
    CASE WHEN s0_all = 0 OR s1_all = 0 THEN NULL
        WHEN s0 = 0 OR s1 = 0 THEN p1 / s1_all - p0 / s0_all - (s1 / s1_all - s0 / s0_all) * p0_all / s0_all
        ELSE (s1 / s1_all - s0 / s0_all) * (p0 / s0 - p0_all / s0_all) END AS mix_effect
FROM x
