SELECT f.*, p.product_price
FROM f_order AS f
JOIN d_craftsman AS m USING (craftsman_id)
JOIN d_product AS p USING (product_id)
JOIN d_customer AS c USING (customer_id)
WHERE NOT EXISTS (
    SELECT 1
    FROM {sources_unify} AS s
    WHERE (s.craftsman_name, s.craftsman_email, s.product_name, s.product_description, s.product_price,
           s.customer_name, s.customer_email, s.order_created_date)
        IS NOT DISTINCT FROM
          (m.craftsman_name, m.craftsman_email, p.product_name, p.product_description, p.product_price,
           c.customer_name, c.customer_email, f.order_created_date)
)
