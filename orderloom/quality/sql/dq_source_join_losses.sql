-- `matches` is null for an order that lacks a join id.
WITH judged AS (
    SELECT 'src2_masters_products' AS lookup_table, if(product_id IS NULL OR craftsman_id IS NULL, NULL, (
        SELECT count(DISTINCT l) FROM src2_masters_products AS l
        WHERE l.product_id = o.product_id AND l.craftsman_id = o.craftsman_id)) AS matches
    FROM src2_orders_customers AS o
    UNION ALL
    SELECT 'src3_craftsmen', if(craftsman_id IS NULL, NULL, (
        SELECT count(DISTINCT l) FROM src3_craftsmen AS l WHERE l.craftsman_id = o.craftsman_id))
    FROM src3_orders AS o
    UNION ALL
    SELECT 'src3_customers', if(customer_id IS NULL, NULL, (
        SELECT count(DISTINCT l) FROM src3_customers AS l WHERE l.customer_id = o.customer_id))
    FROM src3_orders AS o
    UNION ALL
    SELECT 'ext_customers', if(customer_id IS NULL, NULL, (
        SELECT count(DISTINCT l) FROM ext_customers AS l WHERE l.customer_id = o.customer_id))
    FROM ext_products_orders AS o
)
SELECT
    lookup_table,
    count(judged.lookup_table) AS order_rows,
    count(judged.lookup_table) - count(matches) AS null_key,
    count(*) FILTER (matches = 0) AS unmatched,
    count(*) FILTER (matches = 1) AS matched_once,
    count(*) FILTER (matches > 1) AS multiplied
FROM (VALUES ('src2_masters_products'), ('src3_craftsmen'), ('src3_customers'), ('ext_customers')) AS lookups(lookup_table)
LEFT JOIN judged USING (lookup_table)
GROUP BY lookup_table
