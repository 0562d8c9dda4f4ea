-- The newest source's orders, with the expected columns that are null.
SELECT *, concat_ws(',',
    if(craftsman_id IS NULL, 'craftsman_id', NULL),
    if(craftsman_birthday IS NULL, 'craftsman_birthday', NULL),
    if(craftsman_address IS NULL, 'craftsman_address', NULL),
    if(craftsman_email IS NULL, 'craftsman_email', NULL),
    if(product_id IS NULL, 'product_id', NULL),
    if(product_price IS NULL, 'product_price', NULL),
    if(product_name IS NULL, 'product_name', NULL),
    if(order_created_date IS NULL, 'order_created_date', NULL),
    if(order_status IS NULL, 'order_status', NULL),
    if(customer_id IS NULL, 'customer_id', NULL)) AS null_columns
FROM ext_products_orders
