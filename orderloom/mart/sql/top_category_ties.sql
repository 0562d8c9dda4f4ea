WITH leaders AS (
    SELECT customer_id, report_period, product_type, count(*) AS order_count
    FROM {mart_orders}
    GROUP BY customer_id, report_period, product_type
    QUALIFY order_count = max(order_count) OVER (PARTITION BY customer_id, report_period)
)
SELECT *, count(*) OVER (PARTITION BY customer_id, report_period) AS tied_types FROM leaders
