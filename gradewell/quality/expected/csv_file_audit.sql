SELECT
    file_name,
    count(*) AS n_lines,
    bool_or(is_header AND line_no = 1) AS has_header,
    count(*) FILTER (outcome = 'skipped') AS skipped_lines,
    count(*) FILTER (outcome = 'rejected') AS rejected_lines,
    count(*) FILTER (outcome = 'accepted') AS accepted_lines,
    count(*) FILTER (outcome = 'accepted' AND n_fields < 12) AS short_lines,
    min(line_no) FILTER (outcome = 'rejected') AS first_rejected_line
FROM ${classified_lines}
GROUP BY file_name
