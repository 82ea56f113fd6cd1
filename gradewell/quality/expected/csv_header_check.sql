WITH split AS (
    SELECT
        *,
        string_split(
            'Evaluation_ID,Date,Agent,Team,Supervisor,Process,Evaluation_Score,Errors,Critical_Error,'
            || 'Customer_Satisfaction,Resolution_Time_Min,Status', ','
        ) AS declared,
        if(
            regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+'),
            regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            []
        ) AS fields
    FROM ${classified_lines}
),
named AS (
    SELECT *, [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN fields] AS found FROM split
),
marked AS (
    SELECT *, is_header OR len(list_intersect(found, declared)) >= 2 AS heads FROM named
),
sections AS (
    SELECT *, sum(heads::INT) OVER in_file AS section, row_number() OVER in_file AS place
    FROM marked
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no, line_id)
)
SELECT
    line_id,
    file_name,
    line_no,
    CASE WHEN NOT heads THEN 'missing' WHEN found = declared THEN 'ok'
         WHEN list_sort(found) = list_sort(declared) THEN 'reordered' ELSE 'different' END AS header_state,
    if(heads, array_to_string([n FOR n IN declared IF n NOT IN found], ','), NULL) AS absent_columns,
    if(
        heads,
        array_to_string([n FOR n, i IN declared IF n IN found AND found[i] IS DISTINCT FROM n], ','),
        NULL
    ) AS moved_columns,
    if(heads, len(found) - len(list_intersect(found, declared)), NULL)::INT AS extra_fields,
    (sum((NOT heads AND text <> '')::INT) OVER (PARTITION BY file_name, section))::BIGINT AS data_lines
FROM sections
QUALIFY heads OR place = 1
