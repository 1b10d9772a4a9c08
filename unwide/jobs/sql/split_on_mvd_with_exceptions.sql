-- Part professors from rooms for the courses in which every professor uses every room.
WITH judged AS (
    SELECT *, count(DISTINCT [professor]) OVER w * count(DISTINCT [classroom]) OVER w
        = count(*) OVER w AS regular
    FROM (SELECT DISTINCT course, professor, classroom FROM enrollments)
    WINDOW w AS (PARTITION BY course)
)
SELECT 'exceptions_table' AS table_name, course, professor, classroom FROM judged WHERE NOT regular
UNION SELECT 'course_professor_table', course, professor, NULL FROM judged WHERE regular
UNION SELECT 'course_classroom_table', course, NULL, classroom FROM judged WHERE regular
