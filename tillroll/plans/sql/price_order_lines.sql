-- Register order lines priced, given a transaction id, and enriched from the product master.
WITH priced AS (
    SELECT *, base_price_yen - (base_price_yen % 10) AS unit_price_yen FROM order_lines
),
discounted AS (
    SELECT *, CAST(TRUNC(CAST(unit_price_yen * qty AS DOUBLE) * discount_rate) AS BIGINT) AS discount_yen
    FROM priced
)
SELECT o.order_line_id, o.ordered_at AS datetime, o.store_id,
    'T' || strftime(o.ordered_at, '%Y%m%d%H%M') || '_' || CAST(o.store_id AS VARCHAR) || '_' || printf('%06d', o.ordinal // 3) AS transaction_id,
    o.product_code, m.department, m.category, m.product_name, o.qty,
    CAST(o.unit_price_yen * o.qty - o.discount_yen AS BIGINT) AS sales_yen,
    CAST(TRUNC(CAST(o.unit_price_yen * o.qty - o.discount_yen AS DOUBLE) * (1.0 - o.margin_rate)) AS BIGINT) AS cost_yen,
    o.discount_yen
FROM discounted o
LEFT JOIN product_master m ON m.product_code = o.product_code
