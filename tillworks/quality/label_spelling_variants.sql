WITH written AS (
    SELECT unnest(['country', 'city']) AS column_name, unnest([country, city]) AS spelling FROM raw_customers
    UNION ALL
    SELECT unnest(['category', 'sub_category']), unnest([category, sub_category]) FROM raw_products
),
counted AS (
    SELECT column_name, spelling, count(*) AS row_count FROM written WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT *, first_value(spelling) OVER alike AS usual_spelling, first_value(row_count) OVER alike AS usual_row_count
FROM counted
WINDOW alike AS (
    PARTITION BY column_name, lower(trim(regexp_replace(spelling, ' +', ' ', 'g'), ' '))
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
