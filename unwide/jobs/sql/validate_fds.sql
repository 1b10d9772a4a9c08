-- Measure how badly enrollments breaks each of its declared functional dependencies.
WITH pairs(determinant, dependent, lhs, n) AS (
    SELECT 'student_id', 'first_name', [student_id::VARCHAR], count(*)
    FROM enrollments GROUP BY student_id, first_name
    UNION ALL
    SELECT 'student_id', 'last_name', [student_id::VARCHAR], count(*)
    FROM enrollments GROUP BY student_id, last_name
    UNION ALL
    SELECT 'student_id', 'major', [student_id::VARCHAR], count(*)
    FROM enrollments GROUP BY student_id, major
    UNION ALL
    SELECT 'course', 'course_start', [course], count(*)
    FROM enrollments GROUP BY course, course_start
    UNION ALL
    SELECT 'course', 'course_end', [course], count(*)
    FROM enrollments GROUP BY course, course_end
    UNION ALL
    SELECT 'course', 'professor', [course], count(*)
    FROM enrollments GROUP BY course, professor
    UNION ALL
    SELECT 'professor', 'professor_email', [professor], count(*)
    FROM enrollments GROUP BY professor, professor_email
    UNION ALL
    SELECT 'classroom', 'building', [classroom], count(*)
    FROM enrollments GROUP BY classroom, building
    UNION ALL
    SELECT 'student_id,course', 'classroom', [student_id::VARCHAR, course], count(*)
    FROM enrollments GROUP BY student_id, course, classroom
    UNION ALL
    SELECT 'student_id,course', 'grade', [student_id::VARCHAR, course], count(*)
    FROM enrollments GROUP BY student_id, course, grade
), determinant_groups AS (
    SELECT determinant, dependent, count(*) AS n_values, sum(n) - max(n) AS minority
    FROM pairs GROUP BY determinant, dependent, lhs
)
SELECT determinant, dependent, count(*) AS n_groups,
    count(*) FILTER (n_values > 1) AS violating_groups, sum(minority)::BIGINT AS rows_to_remove,
    violating_groups = 0 AS holds
FROM determinant_groups GROUP BY determinant, dependent
