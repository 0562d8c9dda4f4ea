-- All but customer_id, which is free for new rows.
WITH offers AS (
    SELECT customer_name AS name, customer_email AS email, customer_address AS address, customer_birthday AS birthday
    FROM {sources_unify}
    WHERE name IS NOT NULL AND email IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY name, email
        ORDER BY order_created_date DESC NULLS LAST, address DESC NULLS LAST, birthday DESC NULLS LAST) = 1
)
SELECT
    coalesce(name, d.customer_name) AS customer_name,
    if(name IS NULL, d.customer_address, address) AS customer_address,
    if(name IS NULL, d.customer_birthday, birthday) AS customer_birthday,
    coalesce(email, d.customer_email) AS customer_email,
    d.customer_id AS stored_id,
    CASE
        WHEN stored_id IS NULL THEN 'inserted'
        WHEN name IS NULL THEN 'kept'
        WHEN address IS DISTINCT FROM d.customer_address OR birthday IS DISTINCT FROM d.customer_birthday THEN 'updated'
        ELSE 'kept'
    END AS action,
    if(action = 'kept', d.load_dttm, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS load_dttm
FROM d_customer AS d FULL JOIN offers ON name = d.customer_name AND email = d.customer_email
