WITH customers AS (
    SELECT source, count(DISTINCT order_id) AS order_count
    FROM {source_orders}
    WHERE customer_id IS NOT NULL
    GROUP BY source, customer_id
)
SELECT source, order_count, count(*) AS customer_count, count(*) / sum(count(*)) OVER (PARTITION BY source) AS customer_share
FROM customers
GROUP BY source, order_count
