WITH staged AS {sources_unify}
SELECT
    'craftsman' AS dimension, craftsman_name AS name, craftsman_email AS email, NULL AS description, NULL AS price,
    craftsman_address AS address, craftsman_birthday AS birthday, NULL AS type, max(order_created_date) AS last_order_date
FROM staged
WHERE name IS NOT NULL AND email IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT
    'product' AS dimension, product_name AS name, product_description AS description, product_price AS price,
    product_type AS type, max(order_created_date) AS last_order_date
FROM staged
WHERE name IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT
    'customer' AS dimension, customer_name AS name, customer_email AS email,
    customer_address AS address, customer_birthday AS birthday, max(order_created_date) AS last_order_date
FROM staged
WHERE name IS NOT NULL AND email IS NOT NULL
GROUP BY ALL
