-- Each line's date with the calendar's holiday flag (0 off the calendar) and name.
SELECT p.line_id, CAST(p.datetime AS DATE) AS date,
    CAST(COALESCE(c.is_holiday, 0) AS INTEGER) AS is_holiday, c.holiday_name
FROM pos_lines p
LEFT JOIN holiday_calendar c ON c.date = CAST(p.datetime AS DATE)
