-- Every export line without byte-order mark and carriage return, and whether it is skipped, rejected or accepted.
SELECT
    *,
    regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS text,
    starts_with(text, 'Evaluation_ID,') AS is_header,
    len(string_split(regexp_replace(text, '"[^"]*"', '', 'g'), ',')) AS n_fields,
    CASE
        WHEN text = '' OR is_header THEN 'skipped'
        WHEN regexp_full_match(text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){0,11}') THEN 'accepted'
        ELSE 'rejected'
    END AS outcome
FROM export_lines
