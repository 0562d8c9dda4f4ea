-- The same as stored_entities, for the craftsman, customer and product on each delivered row.
WITH delivered AS {delivered_rows}
SELECT
    source, 'craftsman' AS entity, craftsman_id AS id, hex(craftsman_name) || ',' || hex(craftsman_email) AS natural_key
FROM delivered
UNION ALL
SELECT source, 'customer', customer_id, hex(customer_name) || ',' || hex(customer_email)
FROM delivered
UNION ALL
SELECT
    source, 'product', product_id,
    hex(product_name) || ',' || coalesce(hex(product_description), '-') || ',' || product_price
FROM delivered
