-- Report the highest form of six tables. The stored report also says what blocks the next.
WITH rights AS (
    SELECT DISTINCT * FROM teaching_rights
), rights_rejoined AS (
    SELECT x.professor, x.course, y.campus
    FROM (SELECT DISTINCT professor, course FROM rights) x
    JOIN (SELECT DISTINCT course, campus FROM rights) y
        ON x.course IS NOT DISTINCT FROM y.course
    SEMI JOIN rights z
        ON x.professor IS NOT DISTINCT FROM z.professor
        AND y.campus IS NOT DISTINCT FROM z.campus
), plans_by_course AS (
    SELECT count(*) AS n,
        count(DISTINCT [professor]) * count(DISTINCT [classroom, textbook]) = n AS professors,
        count(DISTINCT [classroom]) * count(DISTINCT [professor, textbook]) = n AS classrooms
    FROM (SELECT DISTINCT * FROM teaching_plans) GROUP BY course
)
SELECT 'course_listings' AS relation_name, count(*) AS n_rows,
    if(bool_or(concat(professors, classrooms, textbooks) LIKE '%,%'), 'UNF', '5NF') AS highest_form
FROM (SELECT DISTINCT * FROM course_listings)
UNION ALL
SELECT 'enrollments', count(*), CASE
    WHEN count(DISTINCT [student_id]) < count(*) AND count(DISTINCT [student_id]) IN (
            count(DISTINCT (student_id, first_name)),
            count(DISTINCT (student_id, last_name))) THEN '1NF'
    WHEN count(DISTINCT [course]) < count(*) AND count(DISTINCT [course]) IN (
            count(DISTINCT (course, course_start)),
            count(DISTINCT (course, course_end)),
            count(DISTINCT (course, professor))) THEN '1NF'
    WHEN count(DISTINCT [professor]) < count(*) AND count(DISTINCT [professor]) IN (
            count(DISTINCT (professor, professor_email))) THEN '2NF'
    ELSE '5NF' END
FROM (
    SELECT DISTINCT student_id, first_name, last_name, course, professor, professor_email,
        course_start, course_end, classroom
    FROM enrollments)
UNION ALL
SELECT 'faculty', count(*), CASE
    WHEN count(DISTINCT [dept]) < count(*) AND count(DISTINCT [dept]) IN (
            count(DISTINCT (dept, college))) THEN '2NF'
    WHEN count(DISTINCT [college]) < count(*) AND count(DISTINCT [college]) IN (
            count(DISTINCT (college, dean))) THEN '2NF'
    ELSE '5NF' END
FROM (SELECT DISTINCT * FROM faculty)
UNION ALL
SELECT 'tutoring', count(*), CASE
    WHEN count(DISTINCT [tutor]) < count(*) AND count(DISTINCT [tutor]) IN (
            count(DISTINCT (tutor, subject))) THEN '3NF'
    ELSE '5NF' END
FROM (SELECT DISTINCT student_id, subject, tutor, weekly_minutes FROM tutoring)
UNION ALL
SELECT 'teaching_plans', coalesce(sum(n), 0)::BIGINT,
    if(max(n) > 1 AND (bool_and(professors) OR bool_and(classrooms)), 'BCNF', '5NF')
FROM plans_by_course
UNION ALL
SELECT 'teaching_rights', count(*),
    if(count(*) > 1 AND count(*) = (SELECT count(*) FROM rights_rejoined), '4NF', '5NF')
FROM rights
