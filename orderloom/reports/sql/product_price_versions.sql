SELECT
    product_name, product_description, product_price,
    CAST(row_number() OVER history AS INTEGER) AS version,
    count(*) AS order_count,
    min(order_created_date) AS first_date,
    max(order_created_date) AS last_date,
    product_price - lag(product_price) OVER history AS price_change
FROM {dated_orders}
WHERE product_name IS NOT NULL AND product_price IS NOT NULL
GROUP BY product_name, product_description, product_price
WINDOW history AS (PARTITION BY product_name, product_description ORDER BY min(order_created_date), product_price)
QUALIFY count(*) OVER (PARTITION BY product_name, product_description) > 1
