SELECT DISTINCT u.* REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at, days.day::VARCHAR AS birthday),
       (FROM run) AS load_date
FROM customer_updates u
LEFT JOIN days ON days.text = u.birthday
