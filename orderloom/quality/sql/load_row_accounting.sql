WITH
sources AS (SELECT * FROM (VALUES ('src1', 1), ('src2', 2), ('src3', 3), ('ext', 4)) AS sources(source, place)),
exported AS (
    SELECT 'src1' AS source, true AS kept FROM src1_orders_wide
    UNION ALL
    SELECT 'src2', EXISTS (
        SELECT 1 FROM src2_masters_products WHERE product_id = o.product_id AND craftsman_id = o.craftsman_id)
    FROM src2_orders_customers AS o
    UNION ALL
    SELECT 'src3', EXISTS (SELECT 1 FROM src3_craftsmen WHERE craftsman_id = o.craftsman_id)
        AND EXISTS (SELECT 1 FROM src3_customers WHERE customer_id = o.customer_id)
    FROM src3_orders AS o
    UNION ALL
    SELECT 'ext', EXISTS (SELECT 1 FROM ext_customers WHERE customer_id = o.customer_id) FROM ext_products_orders AS o
),
joined AS {delivered_rows},
own_rows AS (
    SELECT DISTINCT source, struct_pack(*COLUMNS(* EXCLUDE (source))) AS content,
        order_created_date IS NULL OR craftsman_name IS NULL OR craftsman_email IS NULL OR product_name IS NULL
            OR product_price IS NULL OR customer_name IS NULL OR customer_email IS NULL AS rejected
    FROM joined
),
fates AS (
    SELECT source, rejected, place > min(place) OVER (PARTITION BY content) AS shared
    FROM own_rows JOIN sources USING (source)
)
SELECT
    source,
    (SELECT count(*) FROM exported WHERE source = s.source) AS exported_rows,
    (SELECT count(*) FROM joined WHERE source = s.source)
        - (SELECT count(*) FROM exported WHERE source = s.source AND kept) AS multiplied_rows,
    (SELECT count(*) FROM joined WHERE source = s.source)
        - (SELECT count(*) FROM fates WHERE source = s.source) AS repeated_rows,
    (SELECT count(*) FROM exported WHERE source = s.source AND NOT kept) AS dropped_rows,
    (SELECT count(*) FROM fates WHERE source = s.source) AS distinct_rows,
    (SELECT count(*) FROM fates WHERE source = s.source AND shared) AS shared_rows,
    (SELECT count(*) FROM fates WHERE source = s.source AND NOT shared AND rejected) AS rejected_rows,
    (SELECT count(*) FROM fates WHERE source = s.source AND NOT shared AND NOT rejected) AS fact_rows
FROM sources AS s
