-- Every source's orders joined to their lookups, with the source's name. Copies of a lookup row count once.
SELECT 'src1' AS source, * FROM src1_orders_wide
UNION ALL BY NAME
SELECT 'src2' AS source, *
FROM src2_orders_customers JOIN (SELECT DISTINCT * FROM src2_masters_products) USING (product_id, craftsman_id)
UNION ALL BY NAME
SELECT 'src3' AS source, *
FROM src3_orders
JOIN (SELECT DISTINCT * FROM src3_craftsmen) USING (craftsman_id)
JOIN (SELECT DISTINCT * FROM src3_customers) USING (customer_id)
UNION ALL BY NAME
SELECT 'ext' AS source, * FROM ext_products_orders JOIN (SELECT DISTINCT * FROM ext_customers) USING (customer_id)
