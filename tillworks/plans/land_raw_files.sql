SELECT dataset, file_name, strlen(file_text) AS size_bytes, sha256(file_text) AS sha256
FROM (SELECT 'orders' AS dataset, * FROM order_files UNION ALL SELECT 'products', * FROM product_files)
