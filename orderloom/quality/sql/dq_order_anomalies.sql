WITH f AS {fact_status_cleanup}
SELECT order_id, 'undated' AS rule FROM f WHERE order_created_date IS NULL
UNION ALL SELECT order_id, 'completed_before_created' FROM f WHERE order_completion_date < order_created_date
UNION ALL SELECT order_id, 'done_without_date' FROM f WHERE order_status = 'done' AND order_completion_date IS NULL
UNION ALL SELECT order_id, 'open_with_date'
    FROM f WHERE order_status IN ('created', 'in_progress', 'delivery') AND order_completion_date IS NOT NULL
UNION ALL SELECT order_id, 'unknown_status'
    FROM f WHERE order_status IS NULL OR order_status NOT IN ('created', 'in_progress', 'delivery', 'done')
UNION ALL SELECT order_id, 'bad_price' FROM f JOIN d_product USING (product_id) WHERE coalesce(product_price, 0) <= 0
