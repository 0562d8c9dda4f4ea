-- All but craftsman_id, which is free for new rows.
WITH offers AS (
    SELECT craftsman_name AS name, craftsman_email AS email, craftsman_address AS address, craftsman_birthday AS birthday
    FROM {sources_unify}
    WHERE name IS NOT NULL AND email IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY name, email
        ORDER BY order_created_date DESC NULLS LAST, address DESC NULLS LAST, birthday DESC NULLS LAST) = 1
)
SELECT
    coalesce(name, d.craftsman_name) AS craftsman_name,
    if(name IS NULL, d.craftsman_address, address) AS craftsman_address,
    if(name IS NULL, d.craftsman_birthday, birthday) AS craftsman_birthday,
    coalesce(email, d.craftsman_email) AS craftsman_email,
    d.craftsman_id AS stored_id,
    CASE
        WHEN stored_id IS NULL THEN 'inserted'
        WHEN name IS NULL THEN 'kept'
        WHEN address IS DISTINCT FROM d.craftsman_address OR birthday IS DISTINCT FROM d.craftsman_birthday THEN 'updated'
        ELSE 'kept'
    END AS action,
    if(action = 'kept', d.load_dttm, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS load_dttm
FROM d_craftsman AS d FULL JOIN offers ON name = d.craftsman_name AND email = d.craftsman_email
