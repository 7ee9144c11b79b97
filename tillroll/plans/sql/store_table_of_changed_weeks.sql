-- Store sales, profit, margin and sales rank of every ISO week holding a line loaded after 2026-03-01 00:00.
WITH lines AS (
    SELECT *, strftime(datetime, '%G-W%V') AS week_label FROM pos_lines
),
changed AS (
    SELECT DISTINCT week_label FROM lines
    WHERE loaded_at > TIMESTAMP '2026-03-01 00:00:00' AND week_label IS NOT NULL
),
stores AS (
    SELECT week_label, store,
        CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
        CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin
    FROM lines
    WHERE store IS NOT NULL AND week_label IN (SELECT week_label FROM changed)
    GROUP BY week_label, store
)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY week_label ORDER BY sales_yen DESC) AS INTEGER) AS sales_rank
FROM stores
