WITH leaders AS (
    SELECT customer_id, craftsman_id, count(*) AS order_count
    FROM {mart_orders}
    GROUP BY customer_id, craftsman_id
    QUALIFY order_count = max(order_count) OVER (PARTITION BY customer_id)
)
SELECT *, count(*) OVER (PARTITION BY customer_id) AS tied_craftsmen FROM leaders
