SELECT
    * REPLACE (if(f.order_status IN ('in-progress', 'in progress'), 'in_progress', f.order_status) AS order_status),
    coalesce(f.order_status IN ('in-progress', 'in progress'), false) AS changed
FROM f_order AS f
