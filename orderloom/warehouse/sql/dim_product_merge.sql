-- All but product_id, which is free for new rows.
WITH offers AS (
    SELECT product_name AS name, product_description AS description, product_price AS price, product_type AS kind
    FROM {sources_unify}
    WHERE name IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY name, description, price ORDER BY order_created_date DESC NULLS LAST, kind DESC NULLS LAST) = 1
)
SELECT
    coalesce(name, d.product_name) AS product_name,
    coalesce(description, d.product_description) AS product_description,
    if(name IS NULL, d.product_type, kind) AS product_type,
    coalesce(price, d.product_price) AS product_price,
    d.product_id AS stored_id,
    CASE
        WHEN stored_id IS NULL THEN 'inserted'
        WHEN name IS NOT NULL AND kind IS DISTINCT FROM d.product_type THEN 'updated'
        ELSE 'kept'
    END AS action,
    if(action = 'kept', d.load_dttm, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS load_dttm
FROM d_product AS d
FULL JOIN offers
    ON name = d.product_name AND price = d.product_price AND description IS NOT DISTINCT FROM d.product_description
