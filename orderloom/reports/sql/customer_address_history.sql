WITH
order_days AS (
    SELECT customer_name, customer_email, order_created_date AS created, max(customer_address) AS customer_address
    FROM {sources_unify}
    WHERE COLUMNS(['customer_name', 'customer_email', 'customer_address', 'order_created_date']) IS NOT NULL
    GROUP BY ALL
),
-- The two row numbers keep the same distance for as long as the address stays the same.
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_name, customer_email ORDER BY created)
        - row_number() OVER (PARTITION BY customer_name, customer_email, customer_address ORDER BY created) AS island
    FROM order_days
),
spells AS (SELECT customer_name, customer_email, customer_address, island, min(created) AS valid_from FROM islands GROUP BY ALL)
SELECT
    customer_name, customer_email, CAST(row_number() OVER history AS INTEGER) AS version,
    customer_address, valid_from, lead(valid_from) OVER history AS valid_to
FROM spells
WINDOW history AS (PARTITION BY customer_name, customer_email ORDER BY valid_from)
