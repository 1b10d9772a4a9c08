-- Move a course's textbooks out of its plans, unless that would invent plans.
WITH tested AS (
    SELECT bool_and(complete) AS holds
    FROM (
        SELECT count(DISTINCT [textbook]) * count(DISTINCT [professor, classroom])
            = count(*) AS complete
        FROM (SELECT DISTINCT * FROM teaching_plans) GROUP BY course)
)
SELECT 'course_professor_classroom_' || if(holds, 'table', 'textbook_table') AS table_name,
    course, professor, classroom, if(holds, NULL, textbook) AS textbook
FROM teaching_plans, tested
UNION
SELECT 'course_textbook_table', course, NULL, NULL, textbook FROM teaching_plans, tested WHERE holds
