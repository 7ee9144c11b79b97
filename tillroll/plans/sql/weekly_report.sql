-- The four report grains (summary, store with sales rank, department-category, day with holiday flag
-- and name) of the latest ISO week, as one long table.
WITH lines AS (
    SELECT *, CAST(datetime AS DATE) AS date, strftime(datetime, '%G-W%V') AS week_label
    FROM pos_lines
),
wl AS (
    SELECT * FROM lines WHERE week_label = (SELECT MAX(week_label) FROM lines)
),
summary AS (
    SELECT 'summary' AS grain, week_label, CAST(NULL AS VARCHAR) AS store, CAST(NULL AS VARCHAR) AS department,
        CAST(NULL AS VARCHAR) AS category, CAST(NULL AS DATE) AS date,
        CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
        CAST(COALESCE(SUM(cost_yen), 0) AS DOUBLE) AS cost_yen,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin,
        CAST(COALESCE(SUM(qty), 0) AS DOUBLE) AS qty,
        CAST(COALESCE(SUM(discount_yen), 0) AS DOUBLE) AS discount_yen,
        CAST(NULL AS INTEGER) AS sales_rank, CAST(NULL AS INTEGER) AS is_holiday, CAST(NULL AS VARCHAR) AS holiday_name
    FROM wl GROUP BY week_label
),
stores AS (
    SELECT 'store' AS grain, week_label, store, CAST(NULL AS VARCHAR) AS department, CAST(NULL AS VARCHAR) AS category,
        CAST(NULL AS DATE) AS date,
        CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
        CAST(COALESCE(SUM(cost_yen), 0) AS DOUBLE) AS cost_yen,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin,
        CAST(COALESCE(SUM(qty), 0) AS DOUBLE) AS qty,
        CAST(COALESCE(SUM(discount_yen), 0) AS DOUBLE) AS discount_yen
    FROM wl WHERE store IS NOT NULL GROUP BY week_label, store
),
dept_category AS (
    SELECT 'dept_category' AS grain, week_label, CAST(NULL AS VARCHAR) AS store, department, category,
        CAST(NULL AS DATE) AS date,
        CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
        CAST(COALESCE(SUM(cost_yen), 0) AS DOUBLE) AS cost_yen,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin,
        CAST(COALESCE(SUM(qty), 0) AS DOUBLE) AS qty,
        CAST(COALESCE(SUM(discount_yen), 0) AS DOUBLE) AS discount_yen,
        CAST(NULL AS INTEGER) AS sales_rank, CAST(NULL AS INTEGER) AS is_holiday, CAST(NULL AS VARCHAR) AS holiday_name
    FROM wl WHERE department IS NOT NULL AND category IS NOT NULL GROUP BY week_label, department, category
),
days AS (
    SELECT 'day' AS grain, week_label, CAST(NULL AS VARCHAR) AS store, CAST(NULL AS VARCHAR) AS department,
        CAST(NULL AS VARCHAR) AS category, date,
        CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
        CAST(COALESCE(SUM(cost_yen), 0) AS DOUBLE) AS cost_yen,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin,
        CAST(COALESCE(SUM(qty), 0) AS DOUBLE) AS qty,
        CAST(COALESCE(SUM(discount_yen), 0) AS DOUBLE) AS discount_yen,
        CAST(NULL AS INTEGER) AS sales_rank, CAST(MAX(is_holiday) AS INTEGER) AS is_holiday,
        MIN(NULLIF(holiday_name, '')) AS holiday_name
    FROM wl GROUP BY week_label, date
)
SELECT * FROM summary
UNION ALL
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY week_label ORDER BY sales_yen DESC) AS INTEGER) AS sales_rank,
    CAST(NULL AS INTEGER) AS is_holiday, CAST(NULL AS VARCHAR) AS holiday_name
FROM stores
UNION ALL
SELECT * FROM dept_category
UNION ALL
SELECT * FROM days
