SELECT
    CAST(timezone('UTC', f.load_dttm) AS DATE) AS load_date,
    order_status,
    count(*) AS count_order,
    CAST(sum(coalesce(product_price, 0)) AS DECIMAL(20, 2)) AS amount,
    CAST(round(amount * 0.1, 2) AS DECIMAL(20, 2)) AS platform_earnings
FROM {fact_status_cleanup} AS f LEFT JOIN d_product USING (product_id)
GROUP BY load_date, order_status
