SELECT id_text AS id, product_id FROM product_rows
