-- Every product by sales, with the share of all sales that it and those before it have.
WITH sold AS (
    SELECT product_code, SUM(sales_yen) AS sales, SUM(sales_yen - cost_yen) AS profit, SUM(qty) AS units
    FROM pos_lines WHERE product_code IS NOT NULL GROUP BY product_code
), every AS (
    SELECT COALESCE(m.product_code, s.product_code) AS product_code, department, category, product_name,
        COALESCE(sales, 0) AS sales, COALESCE(profit, 0) AS profit, COALESCE(units, 0) AS units
    FROM product_master m FULL JOIN sold s ON m.product_code = s.product_code
)
SELECT product_code, department, category, product_name, CAST(sales AS DOUBLE) AS sales_yen,
    CAST(profit AS DOUBLE) AS gross_profit, CAST(units AS DOUBLE) AS qty,
    CAST(ROW_NUMBER() OVER (ORDER BY sales DESC, product_code) AS INT) AS position,
    CAST(SUM(sales) OVER (ORDER BY sales DESC, product_code) AS DOUBLE) / NULLIF(SUM(sales) OVER (), 0) AS cumulative_share
FROM every
