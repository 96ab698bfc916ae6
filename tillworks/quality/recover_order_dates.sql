WITH unreadable AS (
    SELECT id, landed_at, order_text, make_timestamp(epoch_us(landed_at))::DATE AS landing_day,
           regexp_replace(trim(order_text, ' '), '[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$', '') AS bare
    FROM order_rows
    WHERE order_text IS NOT NULL AND order_date IS NULL
),
guessed AS (
    SELECT *,
           CASE WHEN regexp_full_match(bare, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'surrounding_text'
                WHEN regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso'
                WHEN regexp_full_match(bare, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN 'two_digit_year' END AS form,
           year(landing_day) - (year(landing_day) - try_cast(right(bare, 2) AS INT)) % 100 AS full_year,
           try_strptime(
               if(form = 'two_digit_year', left(bare, -2) || full_year, bare), ['%m/%d/%Y', '%Y-%m-%d']
           )::DATE AS day,
           form IS NOT NULL AND day BETWEEN landing_day - 365 AND landing_day AS plausible
    FROM unreadable
)
SELECT id, landed_at, order_text AS order_date,
       if(plausible, day, NULL) AS proposed_date, if(plausible, form, NULL) AS layout
FROM guessed
