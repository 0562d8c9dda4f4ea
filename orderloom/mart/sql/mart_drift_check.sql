WITH
stored AS (SELECT *, id > min(id) OVER (PARTITION BY customer_id, report_period) AS is_duplicate FROM legacy_mart),
waiting AS (
    SELECT customer_id FROM {mart_orders}
    WHERE ready > (SELECT coalesce(max(load_dttm), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM legacy_mart_log)
),
compared AS (
    SELECT
        customer_id, report_period, s.id AS stored_id, is_duplicate,
        s.total_spent AS stored_total_spent, b.total_spent AS built_total_spent,
        concat_ws(',',
            if(s.customer_name IS DISTINCT FROM b.customer_name, 'customer_name', NULL),
            if(s.customer_address IS DISTINCT FROM b.customer_address, 'customer_address', NULL),
            if(s.customer_birthday IS DISTINCT FROM b.customer_birthday, 'customer_birthday', NULL),
            if(s.customer_email IS DISTINCT FROM b.customer_email, 'customer_email', NULL),
            if(s.total_spent IS DISTINCT FROM b.total_spent, 'total_spent', NULL),
            if(s.platform_earnings IS DISTINCT FROM b.platform_earnings, 'platform_earnings', NULL),
            if(s.count_order IS DISTINCT FROM b.count_order, 'count_order', NULL),
            if(s.avg_order_price IS DISTINCT FROM b.avg_order_price, 'avg_order_price', NULL),
            if(s.median_time_order_completed IS DISTINCT FROM b.median_time_order_completed,
                'median_time_order_completed', NULL),
            if(s.top_product_category IS DISTINCT FROM b.top_product_category, 'top_product_category', NULL),
            if(s.top_craftsman_id IS DISTINCT FROM b.top_craftsman_id, 'top_craftsman_id', NULL),
            if(s.count_order_created IS DISTINCT FROM b.count_order_created, 'count_order_created', NULL),
            if(s.count_order_in_progress IS DISTINCT FROM b.count_order_in_progress, 'count_order_in_progress', NULL),
            if(s.count_order_delivery IS DISTINCT FROM b.count_order_delivery, 'count_order_delivery', NULL),
            if(s.count_order_done IS DISTINCT FROM b.count_order_done, 'count_order_done', NULL),
            if(s.count_order_not_done IS DISTINCT FROM b.count_order_not_done, 'count_order_not_done', NULL)
        ) AS differing
    FROM stored AS s FULL JOIN {mart_build} AS b USING (customer_id, report_period)
)
SELECT
    customer_id, report_period, stored_id,
    CASE
        WHEN stored_id IS NULL THEN 'missing'
        WHEN is_duplicate THEN 'duplicate'
        WHEN built_total_spent IS NULL THEN 'surplus'
        WHEN differing <> '' THEN 'changed'
    END AS finding,
    if(finding = 'changed', differing, NULL) AS differing_columns,
    stored_total_spent, built_total_spent,
    customer_id IN (SELECT customer_id FROM waiting) AS pending
FROM compared
WHERE finding IS NOT NULL
