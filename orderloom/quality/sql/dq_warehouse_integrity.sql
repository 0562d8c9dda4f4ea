WITH
members AS {stored_entities},
uses AS (
    SELECT 'craftsman' AS entity, craftsman_id AS id FROM f_order
    UNION ALL SELECT 'product', product_id FROM f_order
    UNION ALL SELECT 'customer', customer_id FROM f_order
),
repeated AS (SELECT entity FROM members GROUP BY entity, natural_key HAVING count(natural_key) > 1)
SELECT
    'd_' || kind AS dimension,
    (SELECT count(*) FROM members WHERE entity = kind) AS row_count,
    (SELECT count(*) FROM members WHERE entity = kind AND natural_key IS NULL) AS null_key_rows,
    (SELECT count(*) FROM repeated WHERE entity = kind) AS repeated_keys,
    (SELECT count(natural_key) - count(DISTINCT natural_key) FROM members WHERE entity = kind) AS surplus_rows,
    (SELECT count(*) FROM members ANTI JOIN uses USING (entity, id) WHERE entity = kind) AS unused_rows,
    (SELECT count(*) FROM uses ANTI JOIN members USING (entity, id) WHERE entity = kind) AS orphan_facts
FROM (VALUES ('craftsman'), ('product'), ('customer')) AS kinds(kind)
