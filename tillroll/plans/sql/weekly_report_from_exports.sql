-- The four report grains of the latest ISO week, over register exports typed as in read_pos.sql.
WITH lines AS (
    SELECT *, CAST(datetime AS DATE) AS date, strftime(datetime, '%G-W%V') AS week_label
    FROM (
        WITH cells AS (
            SELECT *, trim(sold_at) AS s,
                replace(trim(units), ',', '') AS u, replace(trim(amount), ',', '') AS a,
                replace(trim(cost_amt), ',', '') AS c, replace(trim(disc_amt), ',', '') AS d
            FROM pos_exports
        )
        SELECT
            CASE
                WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try(make_timestamp(
                    CAST(substr(s, 1, 4) AS BIGINT), CAST(substr(s, 6, 2) AS BIGINT), CAST(substr(s, 9, 2) AS BIGINT),
                    CAST(substr(s, 12, 2) AS BIGINT), CAST(substr(s, 15, 2) AS BIGINT), CAST(substr(s, 18, 2) AS DOUBLE)))
                WHEN regexp_full_match(s, '\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{1,2}') THEN try(make_timestamp(
                    CAST(regexp_extract(s, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 1) AS BIGINT),
                    CAST(regexp_extract(s, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 2) AS BIGINT),
                    CAST(regexp_extract(s, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 3) AS BIGINT),
                    CAST(regexp_extract(s, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 4) AS BIGINT),
                    CAST(regexp_extract(s, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 5) AS BIGINT), 0))
                WHEN regexp_full_match(s, '\d+(\.\d+)?') AND TRY_CAST(s AS DECIMAL(38, 12)) < 2958466 THEN
                    TIMESTAMP '1899-12-30 00:00:00'
                    + to_microseconds(CAST(round(CAST(s AS DECIMAL(38, 12)) * 86400) AS BIGINT) * 1000000)
            END AS datetime,
            shop_name AS store, dept_name AS department, cat_name AS category, item_cd AS product_code,
            item_nm AS product_name,
            CASE WHEN regexp_full_match(u, '-?\d+(\.0+)?') THEN TRY_CAST(regexp_extract(u, '^(-?\d+)', 1) AS BIGINT) END AS qty,
            CASE WHEN regexp_full_match(a, '-?\d+(\.0+)?') THEN TRY_CAST(regexp_extract(a, '^(-?\d+)', 1) AS BIGINT) END AS sales_yen,
            CASE WHEN regexp_full_match(c, '-?\d+(\.0+)?') THEN TRY_CAST(regexp_extract(c, '^(-?\d+)', 1) AS BIGINT) END AS cost_yen,
            CASE WHEN regexp_full_match(d, '-?\d+(\.0+)?') THEN TRY_CAST(regexp_extract(d, '^(-?\d+)', 1) AS BIGINT) END AS discount_yen,
            receipt_no AS transaction_id, member_no AS customer_id,
            CASE hol_flag WHEN '1' THEN 1 WHEN '0' THEN 0 END AS is_holiday,
            hol_name AS holiday_name, file_name, sheet_row
        FROM cells
    )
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
