-- The facts that have a creation date and a product, with clean statuses.
SELECT
    f.*, p.* EXCLUDE (product_id, load_dttm),
    strftime(order_created_date, '%Y-%m') AS report_period,
    CAST(order_completion_date - order_created_date AS INTEGER) AS duration
FROM {fact_status_cleanup} AS f JOIN d_product AS p USING (product_id)
WHERE order_created_date IS NOT NULL
