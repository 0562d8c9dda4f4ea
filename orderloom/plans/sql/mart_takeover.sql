-- All but id, which is the stored one or the next.
WITH
known AS (SELECT customer_id, report_period, min(id) AS stored_id FROM legacy_mart GROUP BY ALL),
wrong AS (SELECT stored_id FROM {mart_drift_check} WHERE finding = 'changed'),
times AS (SELECT ready FROM {mart_orders} UNION ALL SELECT load_dttm FROM legacy_mart_log)
SELECT
    *,
    CASE
        WHEN stored_id IS NULL THEN 'inserted'
        WHEN stored_id IN (SELECT stored_id FROM wrong) THEN 'corrected'
        ELSE 'kept'
    END AS action,
    (SELECT max(ready) FROM times) AS watermark
FROM {mart_build} LEFT JOIN known USING (customer_id, report_period)
