-- The cover table of the latest week's report: fixed generation time and input name, the week, and its line count.
WITH lines AS (
    SELECT strftime(datetime, '%G-W%V') AS week_label FROM pos_lines
),
week AS (
    SELECT MAX(week_label) AS week_label FROM lines
)
SELECT 'generated_at' AS key, '2026-04-01 09:00:00' AS value
UNION ALL SELECT 'input_path', 'pos_lines'
UNION ALL SELECT 'week_label', week_label FROM week
UNION ALL SELECT 'rows', CAST(COUNT(*) AS VARCHAR) FROM lines WHERE week_label = (SELECT week_label FROM week)
UNION ALL SELECT 'notes', ''
