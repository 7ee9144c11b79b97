-- ISO weeks holding lines loaded after 2026-03-01 00:00, with their count, sales and first load time.
SELECT strftime(datetime, '%G-W%V') AS week_label, COUNT(*) AS late_lines,
    CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS late_sales_yen, MIN(loaded_at) AS first_loaded_at
FROM pos_lines
WHERE loaded_at > TIMESTAMP '2026-03-01 00:00:00' AND datetime IS NOT NULL
GROUP BY 1
