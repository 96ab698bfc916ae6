WITH accepted AS (
    SELECT *
    FROM (
        SELECT DISTINCT * EXCLUDE (birthday_text, unreadable, overlong)
        FROM customer_rows
        WHERE id IS NOT NULL AND NOT unreadable
    )
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
changed AS (
    SELECT * FROM accepted EXCEPT SELECT * EXCLUDE (load_date) FROM served_customers
)
SELECT * REPLACE (make_timestamp(epoch_us(load_date)) AS load_date) FROM served_customers ANTI JOIN changed USING (id)
UNION ALL
SELECT *, (FROM run) FROM changed
