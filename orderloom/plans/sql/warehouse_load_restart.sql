WITH
actions AS (
    SELECT 'd_craftsman' AS table_name, action FROM {dim_craftsman_merge}
    UNION ALL SELECT 'd_product', action FROM {dim_product_merge}
    UNION ALL SELECT 'd_customer', action FROM {dim_customer_merge}
    UNION ALL SELECT 'f_order', action FROM {loaded_facts}
),
first_run AS (
    SELECT
        table_name,
        count(action) AS row_count,
        count(*) FILTER (action = 'inserted') AS inserted_rows,
        count(*) FILTER (action = 'updated') AS updated_rows,
        count(*) FILTER (action = 'kept') AS kept_rows
    FROM (VALUES ('d_craftsman'), ('d_product'), ('d_customer'), ('f_order')) AS warehouse(table_name)
    LEFT JOIN actions USING (table_name)
    GROUP BY table_name
)
SELECT 1 AS run_number, * FROM first_run
UNION ALL
SELECT 2, table_name, row_count, 0, 0, row_count FROM first_run
