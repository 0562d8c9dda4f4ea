-- The figures of each customer and month in a table `chosen_orders`, which has the columns of mart_orders.
WITH
counted AS (
    SELECT *,
        count(product_type) OVER (PARTITION BY customer_id, report_period, product_type) AS of_type,
        count(*) OVER (PARTITION BY customer_id, craftsman_id) AS of_craftsman
    FROM chosen_orders
),
with_favourites AS (
    SELECT *,
        first_value(product_type) OVER (PARTITION BY customer_id, report_period ORDER BY of_type DESC, product_type)
            AS top_product_category,
        first_value(craftsman_id) OVER (PARTITION BY customer_id ORDER BY of_craftsman DESC, craftsman_id)
            AS top_craftsman_id,
        CAST(product_price * 100 AS BIGINT) AS cents
    FROM counted
),
figures AS (
    SELECT
        customer_id, customer_name, customer_address, customer_birthday, customer_email,
        CAST(sum(product_price) AS DECIMAL(15, 2)) AS total_spent,
        CAST(round(sum(product_price) * 0.1, 2) AS DECIMAL(15, 2)) AS platform_earnings,
        -- In whole numbers, because DuckDB averages decimals as floating point.
        CAST(sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // nullif(2 * count(cents), 0)) * 0.01
            AS DECIMAL(10, 2)) AS avg_order_price,
        count(*) AS count_order,
        CAST(quantile_cont(duration, 0.5) AS DECIMAL(10, 1)) AS median_time_order_completed,
        top_product_category, top_craftsman_id,
        count(if(status = 'created', 1, NULL)) AS count_order_created,
        count(if(status = 'in_progress', 1, NULL)) AS count_order_in_progress,
        count(if(status = 'delivery', 1, NULL)) AS count_order_delivery,
        count(if(status = 'done', 1, NULL)) AS count_order_done,
        count(nullif(status, 'done')) AS count_order_not_done,
        report_period
    FROM with_favourites
    GROUP BY ALL
)
SELECT *, concat_ws(',',
    if(customer_name IS NULL, 'customer_name', NULL),
    if(customer_address IS NULL, 'customer_address', NULL),
    if(customer_birthday IS NULL, 'customer_birthday', NULL),
    if(customer_email IS NULL, 'customer_email', NULL),
    if(total_spent IS NULL, 'total_spent', NULL),
    if(top_product_category IS NULL, 'top_product_category', NULL),
    if(report_period IS NULL, 'report_period', NULL)) AS null_columns
FROM figures
