-- Count the rows that five proposed splits of enrollments would lose or invent.
-- A row is held as a list of cells, so that one statement can try many sets of columns.
WITH judged AS (
    SELECT DISTINCT [student_id::VARCHAR, first_name, last_name, course, professor, professor_email,
        course_start::VARCHAR, course_end::VARCHAR, classroom] AS cells
    FROM enrollments
), splits(split_name, a, b) AS (VALUES
    ('by_student', [1, 2, 3], [1, 4, 5, 6, 7, 8, 9]),
    ('by_course', [4, 5], [1, 2, 3, 4, 6, 7, 8, 9]),
    ('by_room', [1, 2, 3, 9], [4, 5, 6, 7, 8, 9]),
    ('disjoint', [1, 2, 3], [4, 5, 6, 7, 8, 9])
), addresses AS (
    SELECT DISTINCT [professor, professor_email] AS pair FROM faculty
), parts(split_name, joined, missing) AS (
    SELECT split_name,
        count(DISTINCT list_select(cells, a)) * count(DISTINCT list_select(cells, b)), 0
    FROM splits, judged GROUP BY split_name, list_select(cells, list_intersect(a, b))
    UNION ALL
    SELECT 'by_faculty', count(*),
        (SELECT count(*) FROM judged ANTI JOIN addresses ON cells[5:6] IS NOT DISTINCT FROM pair)
    FROM (SELECT DISTINCT cells[:5] || cells[7:] AS rest FROM judged)
    JOIN addresses ON rest[5] IS NOT DISTINCT FROM pair[1]
)
SELECT split_name, n_rows, sum(joined)::DECIMAL(38, 0) AS joined_rows,
    sum(missing)::BIGINT AS missing_rows,
    (joined_rows - n_rows + missing_rows)::DECIMAL(38, 0) AS spurious_rows,
    missing_rows = 0 AND spurious_rows = 0 AND split_name <> 'disjoint' AS lossless
FROM parts, (SELECT count(*) AS n_rows FROM judged) GROUP BY split_name, n_rows
