-- Unit price floored to ten yen, discount truncated, net sales, and cost truncated.
WITH priced AS (
    SELECT order_line_id, base_price_yen - (base_price_yen % 10) AS unit_price_yen, qty, discount_rate, margin_rate
    FROM order_lines
),
discounted AS (
    SELECT *, CAST(TRUNC(CAST(unit_price_yen * qty AS DOUBLE) * discount_rate) AS BIGINT) AS discount_yen
    FROM priced
)
SELECT order_line_id, CAST(unit_price_yen AS BIGINT) AS unit_price_yen, discount_yen,
    CAST(unit_price_yen * qty - discount_yen AS BIGINT) AS sales_yen,
    CAST(TRUNC(CAST(unit_price_yen * qty - discount_yen AS DOUBLE) * (1.0 - margin_rate)) AS BIGINT) AS cost_yen
FROM discounted
