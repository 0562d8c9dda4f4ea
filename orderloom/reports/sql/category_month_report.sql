SELECT
    report_period, product_type,
    count(*) AS count_order,
    count(DISTINCT customer_id) AS customer_count,
    CAST(coalesce(sum(product_price), 0) AS DECIMAL(20, 2)) AS total_spent,
    CAST(round(total_spent * 0.1, 2) AS DECIMAL(20, 2)) AS platform_earnings,
    CAST(quantile_cont(duration, 0.5) AS DECIMAL(10, 1)) AS median_time_order_completed,
    CAST(rank() OVER (PARTITION BY report_period ORDER BY count_order DESC) AS INTEGER) AS popularity_rank
FROM {dated_orders}
GROUP BY report_period, product_type
