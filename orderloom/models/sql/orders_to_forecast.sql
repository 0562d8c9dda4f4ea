-- completion_days_predict without its prediction.
SELECT order_id, CAST(order_completion_date - order_created_date AS INTEGER) AS actual_days
FROM f_order
WHERE order_created_date >= DATE '2024-07-01'
