WITH
placed AS {dated_orders},
pauses AS (
    SELECT customer_id, created - lag(created) OVER (PARTITION BY customer_id ORDER BY created) AS gap
    FROM (SELECT DISTINCT customer_id, order_created_date AS created FROM placed)
)
SELECT
    c.customer_id,
    count(order_id) AS count_order,
    count(DISTINCT report_period) AS active_months,
    count(DISTINCT craftsman_id) AS craftsman_count,
    CAST(coalesce(sum(product_price), 0) AS DECIMAL(20, 2)) AS total_spent,
    CAST(round(total_spent * 0.1, 2) AS DECIMAL(20, 2)) AS platform_earnings,
    min(order_created_date) AS first_date,
    max(order_created_date) AS last_date,
    (SELECT CAST(quantile_cont(gap, 0.5) AS DECIMAL(10, 1)) FROM pauses WHERE customer_id = c.customer_id) AS median_gap_days
FROM d_customer AS c LEFT JOIN placed USING (customer_id)
GROUP BY c.customer_id
