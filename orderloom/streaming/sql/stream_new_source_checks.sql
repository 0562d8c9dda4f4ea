SELECT
    strftime(order_created_date, '%Y-%m') AS report_period,
    count(*) AS row_count,
    count(*) FILTER (null_columns <> '') AS rows_with_nulls,
    count(*) - count(DISTINCT order_id) AS repeated_id_rows,
    count(*) FILTER (order_status NOT IN ('created', 'in_progress', 'delivery', 'done')) AS nonstandard_statuses
FROM {new_source_gaps}
GROUP BY report_period
