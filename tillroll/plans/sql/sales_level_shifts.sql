-- For each section the split of its whole weeks into two parts of at least four that leaves the least absolute
-- difference from the parts' medians. Weeks without sales count as 0.
WITH spans AS (
    SELECT section_id, min(date) AS first, max(date) AS last FROM section_days GROUP BY section_id
),
weeks AS (
    SELECT section_id, CAST(unnest(generate_series(
        date_trunc('week', first + INTERVAL 6 DAY), last - INTERVAL 6 DAY, INTERVAL 7 DAY)) AS DATE) AS monday
    FROM spans
),
series AS (
    SELECT w.section_id, w.monday, coalesce(sum(d.sales_yen), 0) AS sales,
        row_number() OVER (PARTITION BY w.section_id ORDER BY w.monday) AS i,
        count(*) OVER (PARTITION BY w.section_id) AS n
    FROM weeks w LEFT JOIN section_days d ON d.section_id = w.section_id AND date_trunc('week', d.date) = w.monday
    GROUP BY w.section_id, w.monday
),
levels AS (
    SELECT s.section_id, s.i AS split, s.monday, median(v.sales) FILTER (v.i < s.i) AS level_before,
        median(v.sales) FILTER (v.i >= s.i) AS level_after, median(v.sales) AS level
    FROM series s JOIN series v USING (section_id)
    WHERE s.i BETWEEN 5 AND s.n - 3
    GROUP BY s.section_id, s.i, s.monday
),
costs AS (
    SELECT l.section_id, l.split, l.monday, l.level_before, l.level_after,
        sum(abs(v.sales - CASE WHEN v.i < l.split THEN l.level_before ELSE l.level_after END)) AS cost,
        sum(abs(v.sales - l.level)) AS whole
    FROM levels l JOIN series v USING (section_id)
    GROUP BY ALL
)
SELECT section_id, strftime(monday, '%G-W%V') AS shift_week, CAST(level_before AS DOUBLE) AS level_before,
    CAST(level_after AS DOUBLE) AS level_after, 1 - cost / nullif(whole, 0) AS explained
FROM costs
QUALIFY row_number() OVER (PARTITION BY section_id ORDER BY cost, split) = 1
