-- Each store's sales per day beside the median of the same weekday in the four weeks before.
WITH span AS (
    SELECT CAST(MIN(datetime) AS DATE) AS low, CAST(MAX(datetime) AS DATE) AS high FROM pos_lines
), days AS (
    SELECT store_id, store, CAST(UNNEST(generate_series(GREATEST(low, opened_on), high, INTERVAL 1 DAY)) AS DATE) AS date
    FROM store_master, span
), sold AS (
    SELECT store, CAST(datetime AS DATE) AS date, COUNT(*) AS n, SUM(sales_yen) AS sales FROM pos_lines GROUP BY ALL
), x AS (
    SELECT store_id, store, date, COALESCE(n, 0) AS lines, COALESCE(sales, 0)::DOUBLE AS sales_yen
    FROM days LEFT JOIN sold USING (store, date)
), usual AS (
    SELECT a.store_id, a.date, CASE WHEN COUNT(*) = 4 THEN MEDIAN(b.sales_yen) END AS usual_sales_yen
    FROM x a JOIN x b ON a.store_id = b.store_id AND a.date - b.date IN (7, 14, 21, 28) GROUP BY ALL
)
SELECT x.*, usual_sales_yen, sales_yen / NULLIF(usual_sales_yen, 0) AS sales_ratio
FROM x LEFT JOIN usual USING (store_id, date)
