WITH
earlier AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id, craftsman_id, customer_id, order_created_date ORDER BY order_id) AS turn
    FROM {fact_status_cleanup}
),
incoming AS (
    SELECT *, true AS arrived, row_number() OVER (
        PARTITION BY product_id, craftsman_id, customer_id, order_created_date
        ORDER BY source_order_id, order_completion_date NULLS FIRST, order_status NULLS FIRST) AS turn
    FROM {fact_build}
)
SELECT
    coalesce(e.order_id, (SELECT greatest(max(order_id), 0) FROM f_order) + row_number() OVER (
        PARTITION BY e.order_id ORDER BY product_id, craftsman_id, customer_id, order_created_date, turn)) AS order_id,
    product_id, craftsman_id, customer_id, order_created_date,
    if(arrived, i.order_completion_date, e.order_completion_date) AS order_completion_date,
    if(arrived, i.order_status, e.order_status) AS order_status,
    e.order_id AS stored_order_id,
    CASE
        WHEN stored_order_id IS NULL THEN 'inserted'
        WHEN arrived AND i.order_completion_date IS DISTINCT FROM e.order_completion_date THEN 'updated'
        WHEN arrived AND i.order_status IS DISTINCT FROM e.order_status THEN 'updated'
        ELSE 'kept'
    END AS action,
    if(action = 'kept', e.load_dttm, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS load_dttm
FROM earlier AS e FULL JOIN incoming AS i USING (product_id, craftsman_id, customer_id, order_created_date, turn)
