-- Export rows under canonical POS names by the register_export_v2 column map, every value unchanged text.
SELECT export_row_id, file_name, sheet_row, sold_at AS datetime, shop_name AS store, dept_name AS department,
    cat_name AS category, item_cd AS product_code, item_nm AS product_name, units AS qty, amount AS sales_yen,
    cost_amt AS cost_yen, disc_amt AS discount_yen, receipt_no AS transaction_id, member_no AS customer_id,
    hol_flag AS is_holiday, hol_name AS holiday_name
FROM pos_exports
