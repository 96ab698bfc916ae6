WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
places AS (
    SELECT row_number() OVER () AS page_row, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, places.host, places.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places
LEFT JOIN rules ON ends_with('.' || places.host, '.' || rules.host) AND starts_with(places.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_row ORDER BY length(rules.host || rules.path) DESC) = 1
