-- The staged orders that can become facts, with clean statuses.
SELECT * EXCLUDE (null_columns)
    REPLACE (if(order_status IN ('in-progress', 'in progress'), 'in_progress', order_status) AS order_status)
FROM {staged_with_reasons}
WHERE null_columns = ''
