-- The words that lie in a run of 35 which the corpus has more than once, and a digest of the others.
WITH split AS ${document_words},
placed AS (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (SELECT number, place, word, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM runs),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY number ORDER BY place ROWS 34 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (number)
GROUP BY number, doc_id
