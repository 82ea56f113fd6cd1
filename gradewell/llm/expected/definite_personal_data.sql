-- Each document's counts of the definite kinds of personal data, and a digest of where they lie.
WITH split AS ${document_words},
kinds (kind_order, kind, pattern) AS (
    VALUES (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
           (2, 'ip', '[0-9]+(\.[0-9]+){3}'),
           (3, 'card', '[0-9]([\x20-]?[0-9])+'),
           (4, 'phone', '\+[0-9][\x20().0-9-]+[0-9]')
),
matched AS (
    SELECT number, kind_order, kind, regexp_extract_all(content, pattern) AS matches,
           regexp_split_to_array(content, pattern) AS gaps
    FROM split, kinds
),
proposed AS (
    SELECT number, kind_order, kind, unnest(matches) AS found, unnest(gaps) AS gap, generate_subscripts(gaps, 1) AS nth
    FROM matched
),
located AS (
    SELECT *, sum(length(gap) + length(found)) OVER (PARTITION BY number, kind ORDER BY nth) AS span_end,
           regexp_extract_all(reverse(found), '[0-9]')::INT[] AS digits
    FROM proposed
    WHERE found IS NOT NULL
),
confirmed AS (
    SELECT number, kind_order, kind, nth, concat_ws(':', kind, span_end - length(found), span_end) AS span
    FROM located
    WHERE CASE kind
        WHEN 'ip' THEN list_max(try_cast(string_split(found, '.') AS DOUBLE[])) <= 255
        WHEN 'card' THEN len(digits) BETWEEN 13 AND 19
            AND list_sum([if(place % 2 = 0, digit * 2 % 10 + digit // 5, digit) FOR digit, place IN digits]) % 10 = 0
        WHEN 'phone' THEN len(digits) BETWEEN 9 AND 15
        ELSE true
    END
)
SELECT doc_id, count(*) FILTER (kind = 'email') AS n_email, count(*) FILTER (kind = 'ip') AS n_ip,
       count(*) FILTER (kind = 'card') AS n_card, count(*) FILTER (kind = 'phone') AS n_phone,
       sha256(coalesce(string_agg(span, ',' ORDER BY kind_order, nth), '')) AS base_sha256
FROM split LEFT JOIN confirmed USING (number)
GROUP BY number, doc_id
