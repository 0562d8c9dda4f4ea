-- The three dimensions' ids, with each natural key as one text. A key that lacks a required part is null.
SELECT 'craftsman' AS entity, craftsman_id AS id, hex(craftsman_name) || ',' || hex(craftsman_email) AS natural_key
FROM d_craftsman
UNION ALL
SELECT 'customer', customer_id, hex(customer_name) || ',' || hex(customer_email)
FROM d_customer
UNION ALL
SELECT
    'product', product_id, hex(product_name) || ',' || coalesce(hex(product_description), '-') || ',' || product_price
FROM d_product
