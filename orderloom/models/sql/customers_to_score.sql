-- repeat_purchase_predict without its score.
SELECT
    customer_id,
    count(*) AS prior_orders,
    CAST(DATE '2024-07-01' - max(order_created_date) AS INTEGER) AS days_since_last,
    customer_id IN (
        SELECT customer_id FROM f_order WHERE order_created_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
    ) AS ordered_again
FROM f_order
WHERE order_created_date < DATE '2024-07-01'
GROUP BY customer_id
