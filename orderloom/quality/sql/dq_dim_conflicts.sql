WITH staged AS {sources_unify}
SELECT dimension, name, email, description, price, variant_count, row_count
FROM (
    SELECT
        'craftsman' AS dimension, craftsman_name AS name, craftsman_email AS email,
        count(DISTINCT (craftsman_address, craftsman_birthday)) AS variant_count, count(*) AS row_count
    FROM staged GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        'customer' AS dimension, customer_name AS name, customer_email AS email,
        count(DISTINCT (customer_address, customer_birthday)) AS variant_count, count(*) AS row_count
    FROM staged GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        'product' AS dimension, product_name AS name, product_description AS description, product_price AS price,
        count(DISTINCT row(product_type)) AS variant_count, count(*) AS row_count
    FROM staged GROUP BY ALL
)
WHERE name IS NOT NULL AND (email IS NOT NULL OR price IS NOT NULL) AND variant_count > 1
