SELECT
    order_id, stored_order_id, f.action, craftsman_name, craftsman_email, craftsman_address,
    product_name, product_type, product_price, customer_name, customer_email, customer_address,
    order_created_date, order_completion_date, order_status, f.load_dttm
FROM {loaded_facts} AS f
LEFT JOIN {loaded_craftsmen} USING (craftsman_id)
LEFT JOIN {loaded_products} USING (product_id)
LEFT JOIN {loaded_customers} USING (customer_id)
