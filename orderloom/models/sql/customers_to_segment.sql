-- customer_segments without the segment.
SELECT
    customer_id,
    CAST(DATE '2024-12-01' - max(order_created_date) AS INTEGER) AS recency_days,
    count(*) AS count_order,
    CAST(coalesce(sum(product_price), 0) AS DECIMAL(20, 2)) AS total_spent
FROM {mart_orders}
WHERE order_created_date < DATE '2024-12-01'
GROUP BY customer_id
