-- Categories bought together: baskets with both, with each, and the lift over chance.
WITH held AS (
    SELECT DISTINCT transaction_id, department, category FROM pos_lines
    WHERE transaction_id IS NOT NULL AND department IS NOT NULL AND category IS NOT NULL AND qty > 0
), each AS (
    SELECT department, category, COUNT(*) AS n FROM held GROUP BY ALL
), together AS (
    SELECT a.department AS department_a, a.category AS category_a, b.department AS department_b, b.category AS category_b,
        COUNT(*) AS baskets
    FROM held a JOIN held b ON a.transaction_id = b.transaction_id
        AND (a.department < b.department OR (a.department = b.department AND a.category < b.category))
    GROUP BY ALL
)
SELECT t.*, a.n AS baskets_a, b.n AS baskets_b,
    baskets::DOUBLE * (SELECT COUNT(DISTINCT transaction_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM together t
JOIN each a ON a.department = department_a AND a.category = category_a
JOIN each b ON b.department = department_b AND b.category = category_b
