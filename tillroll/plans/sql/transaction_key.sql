-- Transaction ids minted from sale minute, store id and the register position divided by three.
SELECT order_line_id,
    'T' || strftime(ordered_at, '%Y%m%d%H%M') || '_' || CAST(store_id AS VARCHAR) || '_' || printf('%06d', ordinal // 3) AS transaction_id
FROM order_lines
