-- All but customer_id, which is free for new rows: the batch merge with only the first source's orders.
WITH
src2_orders_customers AS (SELECT * FROM src2_orders_customers WHERE false),
src3_orders AS (SELECT * FROM src3_orders WHERE false),
ext_products_orders AS (SELECT * FROM ext_products_orders WHERE false)
SELECT * EXCLUDE (load_dttm) FROM {dim_customer_merge}
