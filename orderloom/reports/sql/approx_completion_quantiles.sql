WITH ranked AS (
    SELECT
        product_type, duration,
        row_number() OVER (PARTITION BY product_type ORDER BY duration) AS place,
        count(*) OVER (PARTITION BY product_type) AS n
    FROM {dated_orders}
    WHERE duration IS NOT NULL
)
SELECT
    product_type, count(*) AS count_order, min(duration) AS min_days, max(duration) AS max_days,
    min(duration) FILTER (place = ceil(0.50 * n)) AS p50_days,
    min(duration) FILTER (place = ceil(0.90 * n)) AS p90_days,
    min(duration) FILTER (place = ceil(0.99 * n)) AS p99_days
FROM ranked
GROUP BY product_type
