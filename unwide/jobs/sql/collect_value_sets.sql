-- List each course's professors and rooms, and each student's courses and professors.
WITH pairs(determinant, dependent, determinant_value, v) AS (
    SELECT 'course', 'professor', course, professor FROM enrollments
    UNION SELECT 'course', 'classroom', course, classroom FROM enrollments
    UNION SELECT 'student_id', 'course', student_id::VARCHAR, course FROM enrollments
    UNION SELECT 'student_id', 'professor', student_id::VARCHAR, professor FROM enrollments
)
SELECT determinant, dependent, determinant_value, list(v ORDER BY v NULLS FIRST) AS value_set,
    count(*) AS n_values
FROM pairs GROUP BY ALL
