-- Register exports of source system register_export_v2 typed into canonical POS lines: sale time from
-- 'yyyy-MM-dd HH:mm:ss', 'yyyy/M/d H:mm' or a spreadsheet day serial (from 1899-12-30, to the nearest
-- second); whole numbers with optional thousands commas and a zero fraction; flags '1'/'0'; other text as is.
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
