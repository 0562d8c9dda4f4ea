SELECT
    customer_id, product_id, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
    min(order_created_date) AS first_date, max(order_created_date) AS last_date
FROM ext_products_orders
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY customer_id, product_id
HAVING row_count > 1
