WITH new_keys AS (
    SELECT product_name, product_description, product_price
    FROM {sources_unify}
    WHERE product_name IS NOT NULL AND product_price IS NOT NULL
    EXCEPT
    SELECT product_name, product_description, product_price FROM d_product
)
SELECT
    (SELECT coalesce(max(product_id), 0) FROM d_product)
        + row_number() OVER (ORDER BY product_name, product_description NULLS FIRST, product_price) AS product_id,
    *
FROM new_keys
