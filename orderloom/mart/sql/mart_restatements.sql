WITH
current_mart AS {mart_build},
earlier_mart AS (
    WITH chosen_orders AS (SELECT * FROM {mart_orders} WHERE ready <= TIMESTAMPTZ '2024-11-15 03:00:00+00')
    SELECT * FROM {customer_months} WHERE null_columns = ''
),
months AS (
    SELECT
        report_period,
        CAST(sum(now.count_order) AS BIGINT) AS count_order,
        CAST(sum(now.total_spent) AS DECIMAL(20, 2)) AS total_spent,
        count(*) FILTER (now.count_order IS DISTINCT FROM earlier.count_order) AS pending_customers,
        CAST(sum(now.count_order - coalesce(earlier.count_order, 0)) AS BIGINT) AS pending_orders,
        CAST(sum(now.total_spent - coalesce(earlier.total_spent, 0)) AS DECIMAL(20, 2)) AS pending_amount
    FROM current_mart AS now LEFT JOIN earlier_mart AS earlier USING (customer_id, report_period)
    GROUP BY report_period
)
SELECT * FROM months WHERE pending_orders > 0
