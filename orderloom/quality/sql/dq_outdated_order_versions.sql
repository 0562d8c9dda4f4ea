WITH
exported AS (
    SELECT 'src1' AS source, * FROM src1_orders_wide
    UNION ALL BY NAME SELECT 'src2' AS source, * FROM src2_orders_customers
    UNION ALL BY NAME SELECT 'src3' AS source, * FROM src3_orders
    UNION ALL BY NAME SELECT 'ext' AS source, * FROM ext_products_orders
),
stages AS (
    SELECT * FROM (VALUES
        ('created', 'created', 1), ('in_progress', 'in_progress', 2), ('in-progress', 'in_progress', 2),
        ('in progress', 'in_progress', 2), ('delivery', 'delivery', 3), ('done', 'done', 4)
    ) AS stages(order_status, clean_status, stage)
)
SELECT
    source, order_id, craftsman_id, product_id, customer_id, order_created_date,
    arg_min(clean_status, stage) AS earliest_status,
    arg_max(clean_status, stage) AS latest_status
FROM exported JOIN stages USING (order_status)
GROUP BY source, order_id, craftsman_id, product_id, customer_id, order_created_date
HAVING min(stage) < max(stage)
