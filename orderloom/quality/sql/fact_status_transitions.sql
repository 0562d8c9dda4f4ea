WITH moves AS (
    SELECT
        earlier.order_status AS old_status,
        merged.order_status AS new_status,
        count(*) AS order_count,
        count(*) FILTER (earlier.order_completion_date IS NOT NULL AND merged.order_completion_date IS NULL)
            AS completion_dates_lost
    FROM {fact_merge} AS merged JOIN {fact_status_cleanup} AS earlier ON stored_order_id = earlier.order_id
    WHERE action = 'updated'
    GROUP BY ALL
)
SELECT *, coalesce(
    list_position(['created', 'in_progress', 'delivery', 'done'], new_status)
        < list_position(['created', 'in_progress', 'delivery', 'done'], old_status),
    false) AS is_backward
FROM moves
