-- The facts that have a customer and a product.
SELECT
    f.* EXCLUDE (load_dttm), c.* EXCLUDE (customer_id, load_dttm), product_type, product_price,
    if(order_status IN ('in-progress', 'in progress'), 'in_progress', order_status) AS status,
    strftime(order_created_date, '%Y-%m') AS report_period,
    CAST(order_completion_date - order_created_date AS INTEGER) AS duration,
    f.load_dttm AS order_load_dttm, c.load_dttm AS customer_load_dttm, p.load_dttm AS product_load_dttm,
    greatest(f.load_dttm, c.load_dttm, p.load_dttm) AS ready
FROM f_order AS f JOIN d_customer AS c USING (customer_id) JOIN d_product AS p USING (product_id)
