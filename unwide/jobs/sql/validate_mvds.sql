-- Count the rows that a split on each declared multivalued dependency would invent.
-- A row is held as a list of cells, so that one statement can try many sets of columns.
WITH headers(relation_name, header) AS (VALUES
    ('enrollments',
        ['student_id', 'first_name', 'last_name', 'course', 'professor', 'professor_email',
        'course_start', 'course_end', 'classroom']),
    ('teaching_plans', ['course', 'professor', 'classroom', 'textbook'])
), judged(relation_name, cells) AS (
    SELECT DISTINCT 'enrollments',
        [student_id::VARCHAR, first_name, last_name, course, professor, professor_email,
        course_start::VARCHAR, course_end::VARCHAR, classroom]
    FROM enrollments
    UNION
    SELECT DISTINCT 'teaching_plans',
        [course, professor, classroom, textbook]
    FROM teaching_plans
), rules(relation_name, determinant, dependent) AS (VALUES
    ('enrollments', 'course', 'professor'),
    ('enrollments', 'course', 'classroom'),
    ('enrollments', 'student_id', 'course'),
    ('enrollments', 'student_id', 'professor'),
    ('teaching_plans', 'course', 'professor'),
    ('teaching_plans', 'course', 'classroom,textbook'),
    ('teaching_plans', 'course,professor', 'classroom'),
    ('teaching_plans', 'professor', 'textbook')
), placed AS (
    SELECT rules.*,
        [list_position(header, x) FOR x IN string_split(determinant, ',')] AS lhs,
        [list_position(header, x) FOR x IN string_split(dependent, ',')] AS rhs,
        [i FOR i IN range(1, len(header) + 1) IF NOT list_contains(lhs || rhs, i)] AS rest
    FROM rules JOIN headers USING (relation_name)
), determinant_groups AS (
    SELECT relation_name, determinant, dependent,
        count(DISTINCT list_select(cells, rhs)) * count(DISTINCT list_select(cells, rest))
            - count(*) AS excess
    FROM placed JOIN judged USING (relation_name)
    GROUP BY relation_name, determinant, dependent, list_select(cells, lhs)
)
SELECT relation_name, determinant, dependent, count(*) AS n_groups,
    count(*) FILTER (excess > 0) AS violating_groups, sum(excess)::DECIMAL(38, 0) AS spurious_rows,
    violating_groups = 0 AS holds
FROM determinant_groups GROUP BY relation_name, determinant, dependent
