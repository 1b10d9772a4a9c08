-- Separate the professors, rooms and textbooks that a course's plans combine freely.
WITH judged AS (
    SELECT DISTINCT * FROM teaching_plans
), by_professor AS (
    SELECT coalesce(bool_and(holds) AND bool_or(repeats), false) AS professors
    FROM (
        SELECT count(*) > 1 AS repeats,
            count(DISTINCT [professor]) * count(DISTINCT [classroom, textbook]) = count(*) AS holds
        FROM judged GROUP BY course)
), remainder AS (
    SELECT DISTINCT judged.* REPLACE (if(professors, NULL, professor) AS professor)
    FROM judged, by_professor
), by_classroom AS (
    SELECT coalesce(bool_and(holds) AND bool_or(repeats), false) AS classrooms
    FROM (
        SELECT count(*) > 1 AS repeats,
            count(DISTINCT [classroom]) * count(DISTINCT [professor, textbook]) = count(*) AS holds
        FROM remainder GROUP BY course)
)
SELECT concat('course_', if(professors, '', 'professor_'), if(classrooms, '', 'classroom_'),
        'textbook_table') AS table_name,
    course, professor, if(classrooms, NULL, classroom) AS classroom, textbook
FROM remainder, by_professor, by_classroom
UNION BY NAME
SELECT 'course_professor_table' AS table_name, course, professor
FROM judged, by_professor WHERE professors
UNION BY NAME
SELECT 'course_classroom_table' AS table_name, course, classroom
FROM remainder, by_classroom WHERE classrooms
