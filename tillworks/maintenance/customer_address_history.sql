WITH states AS (
    SELECT id, changed_at, change_type = 'delete' AS deleted, country, city
    FROM customer_updates
    QUALIFY 1 = row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC)
    UNION ALL
    SELECT id, NULL, false, country, city FROM served_customers
),
turns AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
    QUALIFY deleted OR coalesce(lag(deleted) OVER in_time, true)
         OR country IS DISTINCT FROM lag(country) OVER in_time OR city IS DISTINCT FROM lag(city) OVER in_time
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)::INT AS version, country, city,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE NOT deleted
