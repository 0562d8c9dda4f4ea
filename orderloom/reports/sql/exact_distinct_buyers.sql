-- What approx_distinct_buyers estimates.
SELECT
    ['month_type', 'month', 'type', 'all'][grouping(report_period, product_type) + 1] AS level,
    report_period, product_type, count(*) AS count_order, count(DISTINCT customer_id) AS buyers
FROM {dated_orders}
GROUP BY CUBE (report_period, product_type)
HAVING count_order > 0
