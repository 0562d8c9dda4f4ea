-- The four order tables as delivered, without their lookups.
SELECT 'src1' AS source, * FROM src1_orders_wide
UNION ALL BY NAME SELECT 'src2' AS source, * FROM src2_orders_customers
UNION ALL BY NAME SELECT 'src3' AS source, * FROM src3_orders
UNION ALL BY NAME SELECT 'ext' AS source, * FROM ext_products_orders
