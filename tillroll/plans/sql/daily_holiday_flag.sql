-- The highest holiday flag carried by each day's lines.
SELECT CAST(datetime AS DATE) AS date, CAST(MAX(is_holiday) AS INTEGER) AS is_holiday
FROM pos_lines
WHERE datetime IS NOT NULL
GROUP BY 1
