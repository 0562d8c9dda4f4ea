WITH
craftsmen AS (SELECT craftsman_name, craftsman_email, min(craftsman_id) AS id FROM d_craftsman GROUP BY ALL),
customers AS (SELECT customer_name, customer_email, min(customer_id) AS id FROM d_customer GROUP BY ALL),
products AS (
    SELECT product_name, product_price, product_description AS description, min(product_id) AS id
    FROM d_product
    GROUP BY ALL
)
SELECT
    order_id AS source_order_id, products.id AS product_id, craftsmen.id AS craftsman_id, customers.id AS customer_id,
    order_created_date, order_completion_date,
    if(order_status IN ('in-progress', 'in progress'), 'in_progress', order_status) AS order_status
FROM {sources_unify}
JOIN craftsmen USING (craftsman_name, craftsman_email)
JOIN customers USING (customer_name, customer_email)
JOIN products USING (product_name, product_price)
WHERE product_description IS NOT DISTINCT FROM description AND order_created_date IS NOT NULL
