WITH present AS (
    SELECT id, lag(id) OVER (ORDER BY id) AS previous FROM (SELECT DISTINCT id FROM raw_orders WHERE id IS NOT NULL)
)
SELECT previous + 1 AS first_missing, id - 1 AS last_missing
FROM present
WHERE id::HUGEINT - previous > 1
