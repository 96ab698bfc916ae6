WITH cells AS (
    SELECT column_name, text, weight
    FROM (SELECT *, 1 AS weight FROM raw_customers UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        first_name, last_name, email, gender, phone, country, city, birthday, company, department_comp, job
    ))
),
counted AS (
    SELECT *, count(text) OVER (PARTITION BY column_name, text) AS occurrences FROM cells
)
SELECT column_name, (sum(weight) - count(text))::BIGINT AS null_count, count(*) FILTER (text = '') AS empty_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length,
       first(text ORDER BY occurrences DESC, text) AS top_value, max(occurrences) AS top_count
FROM counted
GROUP BY ALL
