-- Flatten the CSV exports into a first-normal-form table as they arrive.
WITH lines AS (
    SELECT file_id, line_no, ',' || regexp_replace(line_text, '\r$', '') AS line
    FROM export_lines WHERE line_no <> 1
), records AS (
    SELECT file_id, line_no,
        regexp_full_match(line, '(,("([^"]|"")*"|[^",\r\n]*)){9}') AS well_formed,
        [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1)] AS f
    FROM lines
), good AS (
    SELECT * FROM records WHERE well_formed AND regexp_full_match(f[1], '[0-9]{1,18}')
), flat AS (
    SELECT file_id, line_no, i::INT AS course_position, j::INT AS classroom_position,
        f[1] AS student_id, f[2] AS first_name, f[3] AS last_name,
        regexp_replace(c, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS course,
        f[5] AS professor, f[6] AS professor_email, f[7] AS course_start, f[8] AS course_end,
        regexp_replace(r, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS classroom
    FROM good,
        unnest(coalesce(string_split(f[4], ','), [NULL])) WITH ORDINALITY AS courses(c, i),
        unnest(coalesce(string_split(f[9], ','), [NULL])) WITH ORDINALITY AS rooms(r, j)
)
SELECT * FROM flat
