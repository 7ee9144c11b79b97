-- Days, mean daily sales and margin by ISO weekday (Monday 1) and the day's holiday flag.
WITH daily AS (
    SELECT CAST(datetime AS DATE) AS date,
        CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
        CAST(MAX(is_holiday) AS INTEGER) AS is_holiday
    FROM pos_lines
    WHERE datetime IS NOT NULL
    GROUP BY 1
)
SELECT CAST(isodow(date) AS INTEGER) AS iso_weekday, is_holiday, CAST(COUNT(*) AS BIGINT) AS days,
    SUM(sales_yen) / COUNT(*) AS mean_daily_sales,
    SUM(gross_profit) / NULLIF(SUM(sales_yen), 0) AS gross_margin
FROM daily
GROUP BY 1, 2
