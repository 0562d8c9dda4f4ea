-- DuckDB's levenshtein counts bytes, so one edit is spelt out: both names agree before and after position i.
WITH people AS (
    SELECT customer_id AS id, customer_name AS name, customer_birthday AS birthday, customer_email AS email
    FROM d_customer
    WHERE name <> '' AND birthday <> DATE '1900-01-01'
)
SELECT
    a.id AS left_id, b.id AS right_id,
    if(a.name = b.name, 0, 1) AS name_distance,
    coalesce(a.email = b.email, false) AS same_email
FROM people AS a JOIN people AS b USING (birthday)
WHERE a.id < b.id AND list_bool_or([
    left(a.name, i - 1) = left(b.name, i - 1) AND (
        substring(a.name, i + 1) = substring(b.name, i + 1)
        OR substring(a.name, i + 1) = substring(b.name, i)
        OR substring(a.name, i) = substring(b.name, i + 1))
    FOR i IN range(1, length(a.name) + 2)])
