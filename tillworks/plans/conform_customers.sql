SELECT *, (FROM run) AS load_date FROM fitting_customers WHERE id IS NOT NULL
