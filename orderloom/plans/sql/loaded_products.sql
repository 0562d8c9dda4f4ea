-- The dimension after a load. New rows count on from the largest id in use.
WITH used AS (SELECT product_id AS id FROM d_product UNION ALL SELECT product_id FROM f_order UNION ALL SELECT 0)
SELECT
    coalesce(stored_id, (SELECT max(id) FROM used) + row_number() OVER (
        PARTITION BY stored_id ORDER BY product_name, product_description NULLS FIRST, product_price)) AS product_id,
    *
FROM {dim_product_merge}
