SELECT * REPLACE (make_timestamp(epoch_us(load_date)) AS load_date) FROM served_customers
UNION ALL BY NAME
SELECT *, (FROM run) AS load_date
FROM (SELECT DISTINCT * FROM fitting_customers ANTI JOIN served_customers USING (id) WHERE id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY id) = 1
