-- The fact table's content after loading: each line id once (re-sent copies are identical).
SELECT DISTINCT line_id, datetime, store, transaction_id, department, category, product_code, product_name,
    qty, sales_yen, cost_yen, discount_yen, customer_id, is_holiday, holiday_name, loaded_at, source_file
FROM pos_lines
