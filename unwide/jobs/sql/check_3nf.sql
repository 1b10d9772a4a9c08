-- Find the transitive dependencies of enrollments, faculty and tutoring.
-- A row is held as a list of cells, so that one statement can try many sets of columns.
WITH headers(relation_name, header) AS (VALUES
    ('enrollments',
        ['student_id', 'first_name', 'last_name', 'course', 'professor', 'professor_email',
        'course_start', 'course_end', 'classroom']),
    ('faculty',
        ['staff_id', 'professor', 'professor_email', 'dept', 'college', 'dean', 'hired_on']),
    ('tutoring', ['student_id', 'subject', 'tutor', 'weekly_minutes', 'tutor_office', 'division'])
), judged(relation_name, cells) AS (
    SELECT DISTINCT 'enrollments',
        [student_id::VARCHAR, first_name, last_name, course, professor, professor_email,
        course_start::VARCHAR, course_end::VARCHAR, classroom]
    FROM enrollments
    UNION
    SELECT DISTINCT 'faculty',
        [staff_id::VARCHAR, professor, professor_email, dept, college, dean,
        hired_on::VARCHAR]
    FROM faculty
    UNION
    SELECT DISTINCT 'tutoring',
        [student_id::VARCHAR, subject, tutor, weekly_minutes::VARCHAR, tutor_office,
        division]
    FROM tutoring
), rules(relation_name, determinant, dependent, dependent_is_prime) AS (VALUES
    ('enrollments', 'professor', 'professor_email', false),
    ('enrollments', 'course,classroom', 'professor', false),
    ('faculty', 'staff_id', 'dept', false),
    ('faculty', 'dept', 'college', false),
    ('faculty', 'college', 'dean', false),
    ('tutoring', 'tutor', 'subject', true),
    ('tutoring', 'tutor', 'tutor_office', false),
    ('tutoring', 'subject', 'division', false)
), projected AS (
    SELECT rules.*,
        list_select(cells, [list_position(header, x) FOR x IN string_split(determinant,
            ',')]) AS lhs,
        cells[list_position(header, dependent)] AS rhs
    FROM rules JOIN headers USING (relation_name) JOIN judged USING (relation_name)
)
SELECT relation_name, determinant, dependent,
    count(DISTINCT lhs) = count(DISTINCT (lhs, rhs)) AS holds,
    count(*) - count(DISTINCT lhs) AS redundant_rows, dependent_is_prime,
    holds AND redundant_rows > 0 AND NOT dependent_is_prime AS violates
FROM projected GROUP BY relation_name, determinant, dependent, dependent_is_prime
