-- Find the minimal keys of up to three columns in four tables.
-- A row is held as a list of cells, so that one statement can try many sets of columns.
WITH headers(relation_name, header) AS (VALUES
    ('enrollments',
        ['student_id', 'first_name', 'last_name', 'course', 'professor', 'professor_email',
        'course_start', 'course_end', 'classroom']),
    ('tutoring', ['student_id', 'subject', 'tutor', 'weekly_minutes', 'tutor_office', 'division']),
    ('faculty',
        ['staff_id', 'professor', 'professor_email', 'dept', 'college', 'dean', 'hired_on']),
    ('teaching_rights', ['professor', 'course', 'campus'])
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
    UNION
    SELECT DISTINCT 'faculty',
        [staff_id::VARCHAR, professor, professor_email, dept, college, dean,
        hired_on::VARCHAR]
    FROM faculty
    UNION
    SELECT DISTINCT 'teaching_rights',
        [professor, course, campus]
    FROM teaching_rights
), subsets AS (
    SELECT relation_name, mask, (1 << len(header)) - 1 AS everything,
        [i FOR i IN range(1, len(header) + 1) IF mask >> (i - 1) & 1 = 1] AS positions,
        array_to_string(list_select(header, positions), ',') AS column_list
    FROM headers, unnest(range(0, 1 << len(header))) AS t(mask)
), superkeys AS (
    SELECT relation_name, mask, column_list
    FROM subsets JOIN judged USING (relation_name) WHERE bit_count(mask) BETWEEN 1 AND 3
    GROUP BY ALL HAVING count(DISTINCT list_select(cells, positions)) = count(*)
)
SELECT relation_name, column_list, bit_count(mask)::INT AS key_size
FROM superkeys k ANTI JOIN superkeys inside
    ON k.relation_name = inside.relation_name AND inside.mask | k.mask = k.mask
    AND inside.mask <> k.mask
