-- The records that customer_record_linkage groups into persons.
SELECT 'src1' AS source, COLUMNS('^customer_') FROM src1_orders_wide
UNION SELECT 'src2', COLUMNS('^customer_') FROM src2_orders_customers
UNION SELECT 'src3', * FROM src3_customers
UNION SELECT 'ext', * FROM ext_customers
