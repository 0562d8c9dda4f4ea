-- The dimension after a load. New rows count on from the largest id in use.
WITH used AS (SELECT craftsman_id AS id FROM d_craftsman UNION ALL SELECT craftsman_id FROM f_order UNION ALL SELECT 0)
SELECT
    coalesce(stored_id, (SELECT max(id) FROM used) + row_number() OVER (
        PARTITION BY stored_id ORDER BY craftsman_name, craftsman_email)) AS craftsman_id,
    *
FROM {dim_craftsman_merge}
