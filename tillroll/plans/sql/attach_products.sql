-- Order lines with the product master's department, category and name; unknown codes keep nulls.
SELECT o.order_line_id, o.product_code, m.department, m.category, m.product_name
FROM order_lines o
LEFT JOIN product_master m ON m.product_code = o.product_code
