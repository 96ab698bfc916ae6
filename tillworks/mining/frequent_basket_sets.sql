WITH RECURSIVE contents AS (
    SELECT DISTINCT customer_id, order_date, sub_category AS item
    FROM sale_rows
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND sub_category IS NOT NULL
),
basket_count AS (
    SELECT count(DISTINCT (customer_id, order_date)) FROM contents
),
subsets AS (
    SELECT customer_id, order_date, [item] AS items, count(*) OVER (PARTITION BY item) AS baskets FROM contents
    UNION ALL
    SELECT customer_id, order_date, list_append(items, item), count(*) OVER (PARTITION BY items, item)
    FROM subsets
    JOIN contents USING (customer_id, order_date)
    WHERE item > items[-1] AND baskets >= 5 AND baskets * 500 >= (FROM basket_count)
)
SELECT DISTINCT array_to_string(items, ' | ') AS itemset, length(items)::INT AS set_size, baskets,
       baskets / (FROM basket_count) AS support
FROM subsets
WHERE baskets >= 5 AND baskets * 500 >= (FROM basket_count)
