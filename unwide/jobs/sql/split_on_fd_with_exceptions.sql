-- Move the professor to a course table for the courses that have just one.
WITH judged AS (
    SELECT *, count(DISTINCT [professor]) OVER (PARTITION BY course) = 1 AS regular
    FROM (SELECT DISTINCT student_id, course, professor, classroom FROM enrollments)
)
SELECT 'exceptions_table' AS table_name, student_id, course, professor, classroom
FROM judged WHERE NOT regular
UNION SELECT 'course_table', NULL, course, professor, NULL FROM judged WHERE regular
UNION SELECT 'student_id_course_table', student_id, course, NULL, classroom FROM judged
    WHERE regular
