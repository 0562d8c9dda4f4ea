SELECT
    craftsman_name, craftsman_email, product_name, product_description, product_price,
    customer_name, customer_email, order_created_date,
    count(*) AS row_count,
    count(DISTINCT order_id) AS order_id_count,
    count(DISTINCT (order_completion_date, order_status)) AS state_count
FROM {loadable_orders}
GROUP BY ALL
HAVING row_count > 1
