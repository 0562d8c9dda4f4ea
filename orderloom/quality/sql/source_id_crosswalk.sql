WITH known AS (SELECT entity, natural_key, min(id) AS warehouse_id FROM {stored_entities} GROUP BY ALL)
SELECT DISTINCT source, entity, id AS source_id, warehouse_id
FROM {delivered_entities} LEFT JOIN known USING (entity, natural_key)
WHERE id IS NOT NULL
