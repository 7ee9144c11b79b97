-- Weekly store measures of priced register order lines, stores named from the store master.
WITH priced AS (
    SELECT *, base_price_yen - (base_price_yen % 10) AS unit_price_yen FROM order_lines
),
lines AS (
    SELECT p.ordered_at, s.store, p.qty,
        CAST(TRUNC(CAST(p.unit_price_yen * p.qty AS DOUBLE) * p.discount_rate) AS BIGINT) AS discount_yen,
        p.unit_price_yen, p.margin_rate
    FROM priced p
    LEFT JOIN store_master s ON s.store_id = p.store_id
),
net AS (
    SELECT strftime(ordered_at, '%G-W%V') AS week_label, store, qty, discount_yen,
        unit_price_yen * qty - discount_yen AS sales_yen,
        CAST(TRUNC(CAST(unit_price_yen * qty - discount_yen AS DOUBLE) * (1.0 - margin_rate)) AS BIGINT) AS cost_yen
    FROM lines
)
SELECT week_label, store,
    CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE) AS sales_yen,
    CAST(COALESCE(SUM(cost_yen), 0) AS DOUBLE) AS cost_yen,
    CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) AS gross_profit,
    CAST(COALESCE(SUM(sales_yen - cost_yen), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(sales_yen), 0) AS DOUBLE), 0) AS gross_margin,
    CAST(COALESCE(SUM(qty), 0) AS DOUBLE) AS qty,
    CAST(COALESCE(SUM(discount_yen), 0) AS DOUBLE) AS discount_yen
FROM net
WHERE week_label IS NOT NULL AND store IS NOT NULL
GROUP BY week_label, store
