-- All but id, which is free.
WITH chosen_orders AS {mart_orders}
SELECT * EXCLUDE (null_columns) FROM {customer_months} WHERE null_columns = ''
