WITH chosen_orders AS {mart_orders}
SELECT customer_id, report_period, null_columns, count_order, total_spent FROM {customer_months} WHERE null_columns <> ''
