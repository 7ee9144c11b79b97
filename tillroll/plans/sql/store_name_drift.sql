-- Store names on lines that are not in the store master, with the master name they match
-- after trimming and case folding (null when none), and their lines and sales.
WITH names AS (
    SELECT store, COUNT(*) AS lines, CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen
    FROM pos_lines
    WHERE store IS NOT NULL
    GROUP BY store
)
SELECT n.store, m.store AS master_store, CAST(n.lines AS BIGINT) AS lines, n.sales_yen
FROM names n
LEFT JOIN store_master m ON lower(trim(m.store)) = lower(trim(n.store))
WHERE n.store NOT IN (SELECT store FROM store_master)
