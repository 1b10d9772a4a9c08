-- Find the list columns of the raw exports, expand them and return the stored flat table.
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
), lists AS (
    SELECT list(i) AS positions
    FROM range(1, 10) AS t(i) WHERE EXISTS (FROM good WHERE contains(f[i], ','))
), items AS (
    SELECT [if(list_contains(positions, i) AND x IS NOT NULL,
            [regexp_replace(item, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
                FOR item IN string_split(x, ',')],
            [x]) FOR x, i IN f] AS c
    FROM good, lists
)
SELECT c[1][1] AS student_id, first_name, last_name, course, professor, professor_email,
    course_start, course_end, classroom
FROM items,
    unnest(c[2]) AS t2(first_name),
    unnest(c[3]) AS t3(last_name),
    unnest(c[4]) AS t4(course),
    unnest(c[5]) AS t5(professor),
    unnest(c[6]) AS t6(professor_email),
    unnest(c[7]) AS t7(course_start),
    unnest(c[8]) AS t8(course_end),
    unnest(c[9]) AS t9(classroom)
