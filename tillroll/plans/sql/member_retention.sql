-- Members by the week of their first purchase, and how many of them bought in each week after it.
WITH visits AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('week', datetime) AS DATE) AS week FROM pos_lines
    WHERE customer_id IS NOT NULL AND datetime IS NOT NULL
), firsts AS (
    SELECT customer_id, MIN(week) AS cohort FROM visits GROUP BY customer_id
), cohorts AS (
    SELECT cohort, COUNT(*) AS members FROM firsts GROUP BY cohort
), grid AS (
    SELECT cohort, members, UNNEST(range(0, 1 + (SELECT MAX(week) FROM visits) - cohort, 7)) AS days FROM cohorts
), came AS (
    SELECT cohort, week - cohort AS days, COUNT(*) AS n FROM firsts JOIN visits USING (customer_id) GROUP BY ALL
)
SELECT strftime(cohort, '%G-W%V') AS cohort_week, CAST(days // 7 AS INT) AS weeks_since, members,
    COALESCE(n, 0) AS active_members, COALESCE(n, 0)::DOUBLE / members AS retention
FROM grid LEFT JOIN came USING (cohort, days)
