-- Lines whose non-null product code or store name is absent from its master.
SELECT 'WARN' AS severity, 'unknown_product' AS "check",
    CAST(COUNT(*) FILTER (WHERE product_code IS NOT NULL
        AND product_code NOT IN (SELECT product_code FROM product_master)) AS BIGINT) AS count
FROM pos_lines
UNION ALL
SELECT 'WARN', 'unknown_store',
    CAST(COUNT(*) FILTER (WHERE store IS NOT NULL
        AND store NOT IN (SELECT store FROM store_master)) AS BIGINT)
FROM pos_lines
