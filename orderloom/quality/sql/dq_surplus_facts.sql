WITH
folded AS (
    SELECT *, row_number() OVER same_key AS turn, first_value(order_id) OVER same_key AS first_order_id
    FROM {dim_duplicate_repair}
    WINDOW same_key AS (PARTITION BY product_id, craftsman_id, customer_id, order_created_date ORDER BY order_id)
),
delivered AS (
    SELECT product_id, craftsman_id, customer_id, order_created_date, count(*) AS source_orders
    FROM {fact_build}
    GROUP BY ALL
)
SELECT
    product_id, craftsman_id, customer_id, order_created_date, first_order_id, source_orders,
    count(*) AS surplus_facts,
    CAST(sum(product_price) AS DECIMAL(20, 2)) AS surplus_amount
FROM folded
JOIN delivered USING (product_id, craftsman_id, customer_id, order_created_date)
JOIN d_product USING (product_id)
WHERE turn > source_orders
GROUP BY ALL
