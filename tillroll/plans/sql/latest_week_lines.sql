-- The lines of the latest ISO week, with their week label.
WITH lines AS (
    SELECT *, strftime(datetime, '%G-W%V') AS week_label FROM pos_lines
)
SELECT * FROM lines WHERE week_label = (SELECT MAX(week_label) FROM lines)
