-- Each day's holiday name: the least non-empty name its lines carry, in binary order.
SELECT CAST(datetime AS DATE) AS date, MIN(NULLIF(holiday_name, '')) AS holiday_name
FROM pos_lines
WHERE datetime IS NOT NULL
GROUP BY 1
