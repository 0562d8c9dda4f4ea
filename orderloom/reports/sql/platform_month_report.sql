WITH
mart AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY report_period) AS visit FROM {mart_build}),
totals AS (
    SELECT
        report_period,
        count(*) AS customer_count,
        count(*) FILTER (visit = 1) AS new_customers,
        CAST(sum(count_order) AS BIGINT) AS count_order,
        CAST(sum(count_order_not_done) AS BIGINT) AS count_order_not_done,
        CAST(sum(total_spent) AS DECIMAL(20, 2)) AS total_spent,
        CAST(sum(platform_earnings) AS DECIMAL(20, 2)) AS platform_earnings
    FROM mart
    GROUP BY report_period
)
SELECT
    t.*,
    CAST(t.total_spent - (
        SELECT total_spent FROM totals
        WHERE report_period = strftime(strptime(t.report_period, '%Y-%m') - INTERVAL 1 MONTH, '%Y-%m')
    ) AS DECIMAL(20, 2)) AS spent_change,
    CAST((
        SELECT sum(platform_earnings) FROM totals WHERE report_period BETWEEN left(t.report_period, 4) AND t.report_period
    ) AS DECIMAL(20, 2)) AS earnings_year_to_date
FROM totals AS t
