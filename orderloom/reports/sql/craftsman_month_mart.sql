WITH counted AS (
    SELECT *, count(product_type) OVER (PARTITION BY craftsman_id, report_period, product_type) AS of_type
    FROM {dated_orders}
)
SELECT
    craftsman_id, report_period, craftsman_name,
    CAST(coalesce(sum(product_price), 0) AS DECIMAL(15, 2)) AS total_sales,
    CAST(round(total_sales * 0.1, 2) AS DECIMAL(15, 2)) AS platform_earnings,
    CAST(total_sales - platform_earnings AS DECIMAL(15, 2)) AS craftsman_earnings,
    count(*) AS count_order,
    count(DISTINCT customer_id) AS customer_count,
    CAST(quantile_cont(duration, 0.5) AS DECIMAL(10, 1)) AS median_time_order_completed,
    first(product_type ORDER BY of_type DESC, product_type) AS top_product_category,
    count(if(order_status = 'created', 1, NULL)) AS count_order_created,
    count(if(order_status = 'in_progress', 1, NULL)) AS count_order_in_progress,
    count(if(order_status = 'delivery', 1, NULL)) AS count_order_delivery,
    count(if(order_status = 'done', 1, NULL)) AS count_order_done,
    count(nullif(order_status, 'done')) AS count_order_not_done
FROM counted JOIN d_craftsman USING (craftsman_id)
GROUP BY craftsman_id, report_period, craftsman_name
