WITH
placed AS (SELECT customer_id, order_created_date AS created FROM f_order WHERE created IS NOT NULL),
members AS (
    SELECT customer_id, min(created) AS joined, count(*) OVER (PARTITION BY date_trunc('month', joined)) AS cohort_size
    FROM placed
    GROUP BY customer_id
)
SELECT
    strftime(joined, '%Y-%m') AS cohort,
    CAST(12 * (year(created) - year(joined)) + month(created) - month(joined) AS INTEGER) AS months_later,
    count(DISTINCT customer_id) AS active_customers,
    count(*) AS count_order,
    cohort_size,
    active_customers / cohort_size AS retention
FROM placed JOIN members USING (customer_id)
GROUP BY cohort, months_later, cohort_size
