-- Receipts per store and week, their size, and how both moved sales against the store's calendar week before.
WITH weeks AS (
    SELECT date_trunc('week', datetime) AS monday, store, count(DISTINCT transaction_id) AS receipts,
        CAST(coalesce(sum(sales_yen), 0) AS DOUBLE) AS sales_yen, CAST(coalesce(sum(qty), 0) AS DOUBLE) AS qty
    FROM pos_lines
    WHERE datetime IS NOT NULL AND store IS NOT NULL AND transaction_id IS NOT NULL
    GROUP BY ALL
)
SELECT strftime(w.monday, '%G-W%V') AS week_label, w.store, w.receipts, w.sales_yen, w.qty,
    w.sales_yen / w.receipts AS sales_per_receipt, w.qty / w.receipts AS units_per_receipt,
    w.sales_yen / nullif(w.qty, 0) AS sales_per_unit,
    (w.receipts - p.receipts) * (p.sales_yen / p.receipts) AS receipts_effect,
    w.receipts * (w.sales_yen / w.receipts - p.sales_yen / p.receipts) AS basket_effect
FROM weeks w LEFT JOIN weeks p ON p.store = w.store AND p.monday = w.monday - INTERVAL 7 DAY
