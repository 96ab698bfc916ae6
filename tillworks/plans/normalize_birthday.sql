SELECT id, birthday_text AS raw_birthday, birthday::VARCHAR AS birthday, unreadable AS refused FROM customer_rows
