WITH
timed AS (SELECT *, date_trunc('quarter', timezone('UTC', ready)) AS quarter_start FROM {mart_orders}),
batches AS (
    SELECT
        quarter_start, row_number() OVER (ORDER BY quarter_start) AS step,
        count(*) AS delta_orders, count(DISTINCT customer_id) AS touched_customers, max(ready) AS watermark
    FROM timed
    GROUP BY quarter_start
),
-- One full build per batch: within each, a customer counts as a customer of their own.
chosen_orders AS (
    SELECT timed.* REPLACE (struct_pack(step := step, id := customer_id) AS customer_id)
    FROM timed JOIN batches ON timed.quarter_start <= batches.quarter_start
),
marts AS (
    SELECT customer_id.step AS step, customer_id.id AS customer, * EXCLUDE (customer_id)
    FROM {customer_months}
    WHERE null_columns = ''
),
earlier AS (SELECT * REPLACE (step + 1 AS step) FROM marts),
different AS (SELECT * FROM marts EXCEPT SELECT * FROM earlier),
inserted AS (SELECT * FROM different ANTI JOIN earlier USING (step, customer, report_period))
SELECT
    year(quarter_start) || '-Q' || quarter(quarter_start) AS batch,
    delta_orders,
    touched_customers,
    (SELECT count(*) FROM inserted WHERE step = b.step) AS inserted_rows,
    (SELECT count(*) FROM different WHERE step = b.step) - (SELECT count(*) FROM inserted WHERE step = b.step) AS changed_rows,
    (SELECT count(*) FROM marts WHERE step = b.step) AS mart_rows,
    (SELECT CAST(coalesce(sum(total_spent), 0) AS DECIMAL(20, 2)) FROM marts WHERE step = b.step) AS total_spent,
    watermark
FROM batches AS b
