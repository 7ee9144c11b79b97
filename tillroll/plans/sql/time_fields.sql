-- Date, ISO year, ISO week and week label of every line.
SELECT line_id, datetime, CAST(datetime AS DATE) AS date,
    CAST(isoyear(datetime) AS INTEGER) AS iso_year,
    CAST(weekofyear(datetime) AS INTEGER) AS iso_week,
    strftime(datetime, '%G-W%V') AS week_label
FROM pos_lines
