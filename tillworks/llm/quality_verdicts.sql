WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, source, text, copies,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, source, coalesce(text, '') AS text, count(*) AS copies FROM documents GROUP BY ALL)
),
placed_words AS (
    SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
phrases AS (
    SELECT document, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed_words
    WINDOW onward AS (PARTITION BY document ORDER BY place)
),
repeats AS (
    SELECT document, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM phrases QUALIFY count(phrase) OVER (PARTITION BY document, phrase) > 1), range(3) AS steps(step)
    GROUP BY document
),
text_lines AS (
    SELECT document, source, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[\x20\x09-\x0D]+', ' ', 'g'), ' ')
               AS normal
    FROM (SELECT document, source, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE line_words > 0
),
judged_lines AS (
    SELECT document, line, line_words,
           count(DISTINCT document) OVER (PARTITION BY text_lines.source, normal)
               > least(greatest(5, 0.01 * documents), 1000) AS frequent
    FROM text_lines
    JOIN (SELECT source, count(*) AS documents FROM texts GROUP BY source) AS hosts
      ON hosts.source IS NOT DISTINCT FROM text_lines.source
),
line_counts AS (
    SELECT document, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (frequent) AS removed_lines,
           sum(line_words) FILTER (frequent) AS removed_words
    FROM judged_lines
    GROUP BY document
),
measured AS (
    SELECT doc_id, unnest(range(copies)), len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(removed_lines, 0) AS removed_lines, coalesce(removed_words, 0)::BIGINT AS removed_words
    FROM texts LEFT JOIN repeats USING (document) LEFT JOIN line_counts USING (document)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * removed_words <= n_words AS kept,
       removed_lines, removed_words
FROM measured
