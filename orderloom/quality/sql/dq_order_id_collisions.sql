WITH
collisions AS (SELECT order_id, count(*) AS row_count FROM {sources_unify} GROUP BY order_id HAVING row_count > 1),
carriers AS (SELECT DISTINCT order_id, source FROM {delivered_rows})
SELECT
    order_id, row_count, CAST(count(*) AS INTEGER) AS source_count,
    string_agg(source, ',' ORDER BY source = 'ext', source) AS sources
FROM collisions JOIN carriers USING (order_id)
GROUP BY order_id, row_count
