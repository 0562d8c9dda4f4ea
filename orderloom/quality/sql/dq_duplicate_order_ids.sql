SELECT source, order_id, count(*) AS row_count, count(DISTINCT o) AS version_count
FROM {source_orders} AS o
GROUP BY source, order_id
HAVING row_count > 1
