WITH
o AS (SELECT * FROM ext_products_orders),
missing AS (
    SELECT count(*) - count(COLUMNS([
        'craftsman_id', 'craftsman_birthday', 'craftsman_address', 'craftsman_email', 'product_id',
        'product_price', 'product_name', 'order_created_date', 'order_status', 'customer_id']))
    FROM o
)
SELECT 'null_' || column_name AS check_name, found FROM missing UNPIVOT (found FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'rows_with_nulls', count(*) FROM {dq_null_rows}
UNION ALL SELECT 'repeated_order_ids', count(*) FROM (SELECT 1 FROM o GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'repeated_customer_products', count(*) FROM {dq_repeat_purchases}
UNION ALL SELECT 'returning_customers', count(customer_id)
    FROM (SELECT customer_id FROM o GROUP BY customer_id HAVING count(DISTINCT order_id) > 1)
UNION ALL SELECT 'unknown_customers', count(customer_id) FROM o ANTI JOIN ext_customers USING (customer_id)
UNION ALL SELECT 'nonstandard_statuses', count(*)
    FROM o WHERE order_status NOT IN ('created', 'in_progress', 'delivery', 'done')
