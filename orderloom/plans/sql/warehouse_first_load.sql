-- All but the four ids, which are free: the loadable orders with the attributes that the merges choose.
WITH
craftsmen AS (SELECT DISTINCT craftsman_name, craftsman_email, craftsman_address FROM {dim_craftsman_merge}),
customers AS (SELECT DISTINCT customer_name, customer_email, customer_address FROM {dim_customer_merge}),
products AS (SELECT DISTINCT product_name, product_description, product_price, product_type FROM {dim_product_merge})
SELECT
    craftsmen.*, products.*, customers.*, order_created_date, order_completion_date, order_status,
    TIMESTAMPTZ '2025-01-01 00:00:00+00' AS load_dttm
FROM {loadable_orders} AS o
JOIN craftsmen USING (craftsman_name, craftsman_email)
JOIN customers USING (customer_name, customer_email)
JOIN products USING (product_name, product_price)
WHERE o.product_description IS NOT DISTINCT FROM products.product_description
