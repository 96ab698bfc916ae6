WITH offered AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (birthday_text, unreadable, overlong) FROM customer_rows WHERE id IS NOT NULL)
),
compared AS (
    SELECT coalesce(n.id, s.id) AS id,
           CASE WHEN versions > 1 THEN 'conflicting' WHEN s.id IS NULL THEN 'added'
                WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS difference,
           concat_ws(',',
               if(n.first_name IS DISTINCT FROM s.first_name, 'first_name', NULL),
               if(n.last_name IS DISTINCT FROM s.last_name, 'last_name', NULL),
               if(n.email IS DISTINCT FROM s.email, 'email', NULL),
               if(n.gender IS DISTINCT FROM s.gender, 'gender', NULL),
               if(n.phone IS DISTINCT FROM s.phone, 'phone', NULL),
               if(n.country IS DISTINCT FROM s.country, 'country', NULL),
               if(n.city IS DISTINCT FROM s.city, 'city', NULL),
               if(n.birthday IS DISTINCT FROM s.birthday, 'birthday', NULL),
               if(n.company IS DISTINCT FROM s.company, 'company', NULL),
               if(n.department_comp IS DISTINCT FROM s.department_comp, 'department_comp', NULL),
               if(n.job IS DISTINCT FROM s.job, 'job', NULL)
           ) AS differing
    FROM offered n
    FULL JOIN served_customers s ON s.id = n.id
)
SELECT DISTINCT id, difference, if(difference = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE difference <> 'changed' OR differing <> ''
