WITH
source_rows AS (
    SELECT 'src1_orders_wide' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM src1_orders_wide
    UNION ALL BY NAME SELECT 'src2_masters_products' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM src2_masters_products
    UNION ALL BY NAME SELECT 'src2_orders_customers' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM src2_orders_customers
    UNION ALL BY NAME SELECT 'src3_orders' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM src3_orders
    UNION ALL BY NAME SELECT 'src3_craftsmen' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM src3_craftsmen
    UNION ALL BY NAME SELECT 'src3_customers' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM src3_customers
    UNION ALL BY NAME SELECT 'ext_products_orders' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM ext_products_orders
    UNION ALL BY NAME SELECT 'ext_customers' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM ext_customers
),
sizes AS (SELECT table_name, count(*) AS size FROM source_rows GROUP BY ALL),
present AS (
    SELECT table_name, column_name, count(*) AS filled, count(*) FILTER (replace(cell, ' ', '') = '') AS blank
    FROM source_rows UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL
)
SELECT
    table_name, column_name, coalesce(size, 0) AS row_count,
    coalesce(size, 0) - coalesce(filled, 0) AS null_count, coalesce(blank, 0) AS blank_count
FROM information_schema.columns LEFT JOIN sizes USING (table_name) LEFT JOIN present USING (table_name, column_name)
WHERE regexp_matches(table_name, '^(src[123]|ext)_')
