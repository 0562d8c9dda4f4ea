SELECT
    craftsman_id, order_status,
    count(*) AS open_orders,
    count(*) FILTER (DATE '2024-11-30' - order_created_date >= 31) AS older_than_30_days,
    CAST(DATE '2024-11-30' - min(order_created_date) AS INTEGER) AS oldest_days,
    CAST(sum(coalesce(product_price, 0)) AS DECIMAL(20, 2)) AS open_amount
FROM {fact_status_cleanup} LEFT JOIN d_product USING (product_id)
WHERE order_created_date <= DATE '2024-11-30' AND order_status IN ('created', 'in_progress', 'delivery')
GROUP BY craftsman_id, order_status
