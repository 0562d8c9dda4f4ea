WITH loaded AS (
    SELECT CAST(timezone('UTC', load_dttm) AS DATE) AS load_date, order_created_date AS created FROM f_order
)
SELECT
    load_date,
    count(*) AS fact_count,
    count(*) FILTER (strftime(created, '%Y-%m') < strftime(load_date, '%Y-%m')) AS late_count,
    count(DISTINCT strftime(created, '%Y-%m')) AS months_touched,
    min(strftime(created, '%Y-%m')) AS oldest_period,
    CAST(max(load_date - created) AS INTEGER) AS max_lag_days
FROM loaded
GROUP BY load_date
