-- Give every line of the owners' dependency files a verdict.
-- A row is held as a list of cells, so that one statement can try many sets of columns.
WITH headers(relation_name, header) AS (VALUES
    ('enrollments',
        ['student_id', 'first_name', 'last_name', 'course', 'professor', 'professor_email',
        'course_start', 'course_end', 'classroom', 'building', 'major', 'grade',
        'remarks', 'recorded_at']),
    ('faculty',
        ['staff_id', 'professor', 'professor_email', 'dept', 'college', 'dean', 'hired_on']),
    ('tutoring', ['student_id', 'subject', 'tutor', 'weekly_minutes', 'tutor_office', 'division']),
    ('teaching_plans', ['course', 'professor', 'classroom', 'textbook']),
    ('teaching_rights', ['professor', 'course', 'campus'])
), judged(relation_name, cells) AS (
    SELECT DISTINCT 'enrollments',
        [student_id::VARCHAR, first_name, last_name, course, professor, professor_email,
        course_start::VARCHAR, course_end::VARCHAR, classroom, building, major,
        grade, remarks, recorded_at::VARCHAR]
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
    UNION
    SELECT DISTINCT 'teaching_plans',
        [course, professor, classroom, textbook]
    FROM teaching_plans
    UNION
    SELECT DISTINCT 'teaching_rights',
        [professor, course, campus]
    FROM teaching_rights
), sides AS (
    SELECT line_id, relation_name, line_text, header,
        [[regexp_replace(x, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
            FOR x IN string_split(side, ',')] FOR side IN string_split_regex(line_text,
                '->>?')] AS s
    FROM dependency_lines LEFT JOIN headers USING (relation_name)
), claims AS (
    SELECT line_id, relation_name, header,
        if(len(s) = 2 AND NOT list_contains(flatten(s), ''),
            if(contains(line_text, '->>'), 'mvd', 'fd'), NULL) AS kind,
        CASE WHEN s = [['']] THEN 'blank'
            WHEN kind IS NULL THEN 'malformed'
            WHEN header IS NULL THEN 'unknown_table'
            WHEN NOT list_has_all(header, flatten(s)) THEN 'unknown_column' END AS defect,
        [list_position(header, x) FOR x IN s[1]] AS lhs,
        [list_position(header, x) FOR x IN s[2]] AS rhs
    FROM sides
), usable AS MATERIALIZED (
    SELECT *, [i FOR i IN range(1, len(header) + 1) IF NOT list_contains(lhs || rhs, i)] AS rest
    FROM claims WHERE defect IS NULL
), determinant_groups AS (
    SELECT line_id, count(DISTINCT list_select(cells, rhs)) AS y,
        if(kind = 'fd', y > 1, y * count(DISTINCT list_select(cells, rest)) > count(*)) AS violating
    FROM usable JOIN judged USING (relation_name)
    GROUP BY line_id, kind, list_select(cells, lhs)
), counted AS (
    SELECT line_id, count(*) FILTER (violating) AS n FROM determinant_groups GROUP BY line_id
)
SELECT line_id, kind, coalesce(defect, if(n > 0, 'broken', 'holds')) AS status,
    if(defect IS NULL, coalesce(n, 0), NULL) AS violating_groups
FROM claims LEFT JOIN counted USING (line_id)
