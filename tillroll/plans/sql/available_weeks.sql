-- The ISO week labels the lines cover, with how many lines each holds.
SELECT strftime(datetime, '%G-W%V') AS week_label, COUNT(*) AS lines
FROM pos_lines
WHERE datetime IS NOT NULL
GROUP BY 1
