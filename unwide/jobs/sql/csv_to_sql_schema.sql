-- Take the raw exports to a stored third-normal-form schema and return its catalog.
-- A row is held as a list of cells, so that one statement can try many sets of columns.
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
), judged AS (
    SELECT DISTINCT [student_id, first_name, last_name, course, professor, professor_email,
        course_start, course_end, classroom] AS cells
    FROM flat
), header(i, column_name, determinant) AS (VALUES
    (1, 'student_id', NULL), (2, 'first_name', 1), (3, 'last_name', 1), (4, 'course', NULL),
    (5, 'professor', 4), (6, 'professor_email', 5), (7, 'course_start', 4), (8, 'course_end', 4),
    (9, 'classroom', NULL)
), moved AS (
    SELECT i, determinant FROM header
    WHERE determinant IS NOT NULL AND (
        SELECT count(DISTINCT [cells[determinant]]) = count(DISTINCT [cells[determinant], cells[i]])
        FROM judged)
), designed AS (
    SELECT column_name || '_table' AS table_name, [h.i] AS keyed, [h.i] || list(m.i) AS members
    FROM moved m JOIN header h ON h.i = m.determinant GROUP BY h.i, column_name
    UNION ALL
    SELECT 'student_id_course_classroom_table', [1, 4, 9], list(i)
        FROM header ANTI JOIN moved USING (i)
)
SELECT d.table_name, column_name, list_contains(d.keyed, i) AS in_key, p.table_name AS refers_to,
    (SELECT count(DISTINCT list_select(cells, d.members)) FROM judged) AS n_rows,
    (SELECT if(max(length(cells[i])) > 255, 'TEXT', 'VARCHAR(255)') FROM judged) AS sql_type
FROM designed d
JOIN header ON list_contains(d.members, i)
LEFT JOIN designed p ON p.keyed = [i] AND p.table_name <> d.table_name
