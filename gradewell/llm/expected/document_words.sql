-- Every document with its words, under a number that tells apart rows with null or repeated ids.
SELECT row_number() OVER (ORDER BY doc_id, text) AS number, doc_id, coalesce(text, '') AS content,
       regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
FROM documents
