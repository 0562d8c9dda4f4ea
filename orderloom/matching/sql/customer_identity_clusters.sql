WITH RECURSIVE
holds AS (
    SELECT
        customer_id AS id,
        'email ' || translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS link
    FROM d_customer
    WHERE trim(customer_email, ' ') <> ''
    UNION ALL
    SELECT customer_id, 'born ' || customer_birthday || ' ' || customer_name
    FROM d_customer
    WHERE trim(customer_name, ' ') <> '' AND customer_birthday <> DATE '1900-01-01'
),
-- In each step, everyone learns the smallest id that the other holders of one of their links have just learned.
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM d_customer
    UNION
    SELECT id, smallest
    FROM (SELECT link, min(reached) AS smallest FROM reach JOIN holds ON id = customer_id GROUP BY link)
    JOIN holds USING (link)
),
clusters AS (SELECT customer_id, min(reached) AS cluster_id FROM reach GROUP BY customer_id),
placed AS (SELECT customer_id, count(*) AS n FROM f_order GROUP BY customer_id)
SELECT
    customer_id, cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    CAST(sum(coalesce(n, 0)) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_orders
FROM clusters LEFT JOIN placed USING (customer_id)
