WITH flags AS (
    SELECT
        entity,
        bool_or(source = 'src1') AS in_src1, bool_or(source = 'src2') AS in_src2, bool_or(source = 'src3') AS in_src3,
        bool_or(source = 'ext') AS in_ext, bool_or(source = 'warehouse') AS in_warehouse
    FROM (SELECT * FROM {delivered_entities} UNION ALL SELECT 'warehouse', * FROM {stored_entities})
    WHERE natural_key IS NOT NULL
    GROUP BY entity, natural_key
)
SELECT *, count(*) AS key_count FROM flags GROUP BY ALL
