-- The dimension after a load. New rows count on from the largest id in use.
WITH used AS (SELECT customer_id AS id FROM d_customer UNION ALL SELECT customer_id FROM f_order UNION ALL SELECT 0)
SELECT
    coalesce(stored_id, (SELECT max(id) FROM used) + row_number() OVER (
        PARTITION BY stored_id ORDER BY customer_name, customer_email)) AS customer_id,
    *
FROM {dim_customer_merge}
