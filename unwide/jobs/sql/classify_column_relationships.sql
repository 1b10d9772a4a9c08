-- Classify every pair of enrollment columns as one-to-one, one-to-many or many-to-many.
WITH headers(relation_name, header) AS (VALUES
    ('enrollments',
        ['student_id', 'first_name', 'last_name', 'course', 'professor', 'professor_email',
        'course_start', 'course_end', 'classroom', 'building', 'major', 'grade'])
), judged(relation_name, cells) AS (
    SELECT DISTINCT 'enrollments',
        [student_id::VARCHAR, first_name, last_name, course, professor, professor_email,
        course_start::VARCHAR, course_end::VARCHAR, classroom, building, major,
        grade]
    FROM enrollments
), pairs AS (
    SELECT DISTINCT i, j, cells[i] AS a, cells[j] AS b
    FROM judged, range(1, 13) AS s(i), range(1, 13) AS t(j) WHERE i < j
), counted AS (
    SELECT i, j, count(*) OVER (PARTITION BY i, j, a) AS b_per_a,
        count(*) OVER (PARTITION BY i, j, b) AS a_per_b
    FROM pairs
)
SELECT header[i] AS column_a, header[j] AS column_b, count(*) AS n_pairs,
    max(b_per_a) AS max_b_per_a, max(a_per_b) AS max_a_per_b,
    CASE WHEN max_b_per_a > 1 AND max_a_per_b > 1 THEN 'M:N' WHEN max_b_per_a > 1 THEN '1:N'
        WHEN max_a_per_b > 1 THEN 'N:1' ELSE '1:1' END AS relationship
FROM counted, headers GROUP BY column_a, column_b
