-- Coded products: item_count products per category, numbered across the hierarchy order.
WITH cats AS (
    SELECT *, COALESCE(SUM(item_count) OVER (
        ORDER BY department_order, category_order, department, category
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset_before
    FROM merch_hierarchy
)
SELECT printf('P%06d', offset_before + n) AS product_code, department, category,
    category || '商品' || CAST(n AS VARCHAR) AS product_name, CAST(n AS INTEGER) AS item_no
FROM cats, range(1, item_count + 1) AS t(n)
