SELECT grouping(year, country, category, cash_or_card)::INT AS rolled_up, year, country, category, cash_or_card,
       count(*) AS orders, sum(quantity_product)::BIGINT AS units, sum(amount) AS sales
FROM sale_rows s
LEFT JOIN served_customers c ON c.id = s.customer_id
GROUP BY CUBE (year, country, category, cash_or_card)
HAVING count(*) > 0
