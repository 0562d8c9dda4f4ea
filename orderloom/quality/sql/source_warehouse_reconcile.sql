WITH
delivered AS (
    SELECT strftime(order_created_date, '%Y-%m') AS report_period, count(*) AS n, sum(product_price) AS amount
    FROM {loadable_orders}
    GROUP BY ALL
),
held AS (
    SELECT strftime(order_created_date, '%Y-%m') AS report_period, count(*) AS n, sum(product_price) AS amount
    FROM f_order LEFT JOIN d_product USING (product_id)
    WHERE order_created_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    report_period,
    coalesce(delivered.n, 0) AS source_orders,
    coalesce(held.n, 0) AS warehouse_orders,
    source_orders - warehouse_orders AS order_gap,
    CAST(coalesce(delivered.amount, 0) AS DECIMAL(20, 2)) AS source_amount,
    CAST(coalesce(held.amount, 0) AS DECIMAL(20, 2)) AS warehouse_amount,
    CAST(source_amount - warehouse_amount AS DECIMAL(20, 2)) AS amount_gap
FROM delivered FULL JOIN held USING (report_period)
