SELECT * FROM served_customers ANTI JOIN customer_updates USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, changed_at, change_type), changed_at AS load_date
FROM last_customer_changes
WHERE change_type <> 'delete'
