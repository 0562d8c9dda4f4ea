-- The counts of which approx_heavy_keys estimates the largest.
SELECT replace(id_column, '_id', '') AS entity, entity_id, count(*) AS order_count
FROM f_order UNPIVOT (entity_id FOR id_column IN (craftsman_id, product_id, customer_id))
GROUP BY ALL
