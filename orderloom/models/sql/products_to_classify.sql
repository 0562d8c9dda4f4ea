-- product_type_predict without its prediction.
SELECT product_id, if(product_type IS NULL, 'missing', 'test') AS role, product_type
FROM d_product
WHERE product_type IS NULL OR product_id % 5 = 0
