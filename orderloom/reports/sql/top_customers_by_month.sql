SELECT
    report_period, customer_id,
    CAST(rank() OVER (PARTITION BY report_period ORDER BY total_spent DESC) AS INTEGER) AS spend_rank,
    customer_name, total_spent, count_order, top_product_category,
    count_order / sum(count_order) OVER (PARTITION BY report_period) AS order_share
FROM {mart_build}
QUALIFY spend_rank <= 10
