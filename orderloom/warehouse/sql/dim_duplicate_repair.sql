WITH
craftsmen AS (
    SELECT craftsman_id AS id, min(craftsman_id) OVER (PARTITION BY craftsman_name, craftsman_email) AS survivor
    FROM d_craftsman
    WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
),
products AS (
    SELECT product_id AS id, min(product_id) OVER (PARTITION BY product_name, product_description, product_price) AS survivor
    FROM d_product
    WHERE product_name IS NOT NULL AND product_price IS NOT NULL
),
customers AS (
    SELECT customer_id AS id, min(customer_id) OVER (PARTITION BY customer_name, customer_email) AS survivor
    FROM d_customer
    WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
)
SELECT
    order_id,
    coalesce(p.survivor, f.product_id) AS product_id,
    coalesce(s.survivor, f.craftsman_id) AS craftsman_id,
    coalesce(c.survivor, f.customer_id) AS customer_id,
    order_created_date, order_completion_date, order_status,
    if(p.survivor < p.id OR s.survivor < s.id OR c.survivor < c.id, TIMESTAMPTZ '2025-01-01 00:00:00+00', f.load_dttm)
        AS load_dttm,
    coalesce(p.survivor < p.id OR s.survivor < s.id OR c.survivor < c.id, false) AS repointed
FROM f_order AS f
LEFT JOIN products AS p ON p.id = f.product_id
LEFT JOIN craftsmen AS s ON s.id = f.craftsman_id
LEFT JOIN customers AS c ON c.id = f.customer_id
