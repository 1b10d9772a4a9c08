-- Find the columns of enrollments and tutoring that depend on only a piece of a key.
-- A row is held as a list of cells, so that one statement can try many sets of columns.
WITH headers(relation_name, header) AS (VALUES
    ('enrollments',
        ['student_id', 'first_name', 'last_name', 'course', 'professor', 'professor_email',
        'course_start', 'course_end', 'classroom']),
    ('tutoring', ['student_id', 'subject', 'tutor', 'weekly_minutes', 'tutor_office', 'division'])
), judged(relation_name, cells) AS (
    SELECT DISTINCT 'enrollments',
        [student_id::VARCHAR, first_name, last_name, course, professor, professor_email,
        course_start::VARCHAR, course_end::VARCHAR, classroom]
    FROM enrollments
    UNION
    SELECT DISTINCT 'tutoring',
        [student_id::VARCHAR, subject, tutor, weekly_minutes::VARCHAR, tutor_office,
        division]
    FROM tutoring
), rules(relation_name, determinant, dependent) AS (VALUES
    ('enrollments', 'student_id', 'first_name'),
    ('enrollments', 'student_id', 'last_name'),
    ('enrollments', 'course', 'course_start'),
    ('enrollments', 'course', 'course_end'),
    ('enrollments', 'course', 'professor'),
    ('enrollments', 'course', 'professor_email'),
    ('tutoring', 'subject', 'division'),
    ('tutoring', 'tutor', 'tutor_office'),
    ('tutoring', 'tutor', 'division')
), projected AS (
    SELECT rules.*,
        list_select(cells, [list_position(header, x) FOR x IN string_split(determinant,
            ',')]) AS lhs,
        cells[list_position(header, dependent)] AS rhs
    FROM rules JOIN headers USING (relation_name) JOIN judged USING (relation_name)
)
SELECT relation_name, determinant, dependent,
    count(DISTINCT lhs) = count(DISTINCT (lhs, rhs)) AS holds,
    count(*) - count(DISTINCT lhs) AS redundant_rows,
    holds AND redundant_rows > 0 AS violates
FROM projected GROUP BY relation_name, determinant, dependent
