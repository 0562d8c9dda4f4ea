SELECT
    order_status,
    if(order_status IN ('in-progress', 'in progress'), 'in_progress', order_status) AS clean_status,
    count(*) AS order_count,
    coalesce(clean_status IN ('created', 'in_progress', 'delivery', 'done'), false) AS is_known
FROM f_order
GROUP BY order_status
