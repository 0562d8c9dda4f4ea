WITH marked AS (SELECT *, TIMESTAMPTZ '2024-11-15 03:00:00+00' AS watermark FROM {mart_orders})
SELECT
    customer_id,
    count(*) FILTER (ready > watermark) AS delta_orders,
    count(*) FILTER (order_load_dttm > watermark) AS by_order,
    count(*) FILTER (customer_load_dttm > watermark) AS by_customer,
    count(*) FILTER (product_load_dttm > watermark) AS by_product,
    count(*) AS total_orders,
    count(DISTINCT report_period) AS total_months,
    count(DISTINCT report_period) FILTER (ready > watermark) AS delta_months
FROM marked
GROUP BY customer_id
HAVING delta_orders > 0
