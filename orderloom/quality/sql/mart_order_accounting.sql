WITH fates AS (
    SELECT
        strftime(f.order_created_date, '%Y-%m') AS report_period,
        o.product_price,
        CASE WHEN o.order_id IS NULL THEN 'orphan' WHEN r.customer_id IS NULL THEN 'mart' ELSE 'rejected' END AS fate
    FROM f_order AS f
    LEFT JOIN {mart_orders} AS o ON o.order_id = f.order_id
    LEFT JOIN {mart_rejects} AS r
        ON r.customer_id = o.customer_id AND r.report_period IS NOT DISTINCT FROM o.report_period
)
SELECT
    report_period,
    count(*) AS stored_orders,
    count(*) FILTER (fate = 'orphan') AS orphan_orders,
    count(*) FILTER (fate = 'rejected') AS rejected_orders,
    count(*) FILTER (fate = 'mart') AS mart_orders,
    CAST(coalesce(sum(product_price) FILTER (fate = 'rejected'), 0) AS DECIMAL(20, 2)) AS rejected_amount,
    CAST(coalesce(sum(product_price) FILTER (fate = 'mart'), 0) AS DECIMAL(20, 2)) AS mart_amount
FROM fates
GROUP BY report_period
