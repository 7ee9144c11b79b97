-- Every POS line as stored in the fact table, repeats included, with its date and ISO week label.
SELECT *, CAST(datetime AS DATE) AS date, strftime(datetime, '%G-W%V') AS week_label
FROM pos_lines
