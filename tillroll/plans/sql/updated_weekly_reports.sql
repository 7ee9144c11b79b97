-- The weekly reports after two loads: lines loaded up to 1 March 2026, then the rest.
WITH lines AS (
    SELECT DISTINCT ON (line_id) *, strftime(datetime, '%G-W%V') AS week_label, CAST(datetime AS DATE) AS date,
           CASE WHEN loaded_at <= TIMESTAMP '2026-03-01 00:00:00' THEN 1 ELSE 2 END AS run
    FROM pos_lines
),
weeks AS (
    SELECT week_label, max(run) AS last_run FROM lines WHERE week_label IS NOT NULL GROUP BY week_label
),
sums AS (
    SELECT CASE grouping_id(store, department, date)
               WHEN 7 THEN 'summary' WHEN 3 THEN 'store' WHEN 5 THEN 'dept_category' ELSE 'day' END AS grain,
           week_label, store, department, category, date,
           CAST(coalesce(sum(sales_yen), 0) AS DOUBLE) AS sales_yen,
           CAST(coalesce(sum(cost_yen), 0) AS DOUBLE) AS cost_yen,
           CAST(coalesce(sum(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
           CAST(coalesce(sum(qty), 0) AS DOUBLE) AS qty,
           CAST(coalesce(sum(discount_yen), 0) AS DOUBLE) AS discount_yen,
           max(is_holiday) AS is_holiday, min(nullif(holiday_name, '')) AS holiday_name
    FROM lines
    WHERE week_label IS NOT NULL
    GROUP BY GROUPING SETS ((week_label), (week_label, store), (week_label, department, category), (week_label, date))
)
SELECT grain, week_label, store, department, category, date, sales_yen, cost_yen, gross_profit,
       CASE WHEN sales_yen <> 0 THEN gross_profit / sales_yen END AS gross_margin, qty, discount_yen,
       CASE WHEN grain = 'store'
            THEN dense_rank() OVER (PARTITION BY grain, week_label ORDER BY sales_yen DESC) END AS sales_rank,
       CASE WHEN grain = 'day' THEN is_holiday END AS is_holiday,
       CASE WHEN grain = 'day' THEN holiday_name END AS holiday_name, last_run
FROM sums JOIN weeks USING (week_label)
WHERE (grain <> 'store' OR store IS NOT NULL)
  AND (grain <> 'dept_category' OR (department IS NOT NULL AND category IS NOT NULL))
