SELECT * EXCLUDE (birthday_text, unreadable, overlong) REPLACE (birthday::VARCHAR AS birthday),
       (FROM run) AS load_date
FROM customer_rows
WHERE NOT unreadable
