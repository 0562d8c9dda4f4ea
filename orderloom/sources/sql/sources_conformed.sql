SELECT DISTINCT *, if(order_status IN ('in-progress', 'in progress'), 'in_progress', order_status) AS clean_status
FROM {delivered_rows}
