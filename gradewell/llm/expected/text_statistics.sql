-- The main counts behind the quality rules, and whether a text is too short or too repetitive to be kept.
WITH split AS ${document_words},
placed AS (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT number, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
),
twins AS (SELECT number, place FROM runs QUALIFY count(*) OVER (PARTITION BY number, phrase) > 1),
covered AS (SELECT number, count(DISTINCT place + step) AS n_covered FROM twins, range(5) steps (step) GROUP BY number),
lined AS (
    SELECT *, [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (number)
