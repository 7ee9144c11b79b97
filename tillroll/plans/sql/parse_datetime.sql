-- Each export row's sale-time text and the time read from it ('yyyy-MM-dd HH:mm:ss', 'yyyy/M/d H:mm'
-- or a spreadsheet day serial from 1899-12-30, to the nearest second); anything else is null.
WITH cells AS (
    SELECT export_row_id, sold_at, trim(sold_at) AS s FROM pos_exports
)
SELECT export_row_id, sold_at,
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
    END AS datetime
FROM cells
