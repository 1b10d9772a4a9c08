-- Count the orphans of the five declared links between the registrar's tables.
WITH children(link, v) AS (
    SELECT 'student', [student_id::VARCHAR] FROM enrollments
    UNION ALL SELECT 'course', [course] FROM enrollments
    UNION ALL SELECT 'professor', [professor] FROM enrollments
    UNION ALL SELECT 'tutor', [tutor] FROM tutoring
    UNION ALL SELECT 'right', [course, professor] FROM enrollments
), parents(link, v) AS (
    SELECT 'student', [student_id::VARCHAR] FROM student_profiles
    UNION SELECT 'course', [course] FROM course_listings
    UNION SELECT 'professor', [professor] FROM faculty
    UNION SELECT 'tutor', [professor] FROM faculty
    UNION SELECT 'right', [course, professor] FROM teaching_rights
)
SELECT c.link, count(*) AS child_rows, count(*) FILTER (p.link IS NULL) AS orphan_rows,
    count(DISTINCT c.v) FILTER (p.link IS NULL) AS orphan_values,
    count(*) FILTER (p.link IS NULL AND list_count(c.v) < len(c.v)) AS null_orphan_rows,
    orphan_rows = 0 AS holds
FROM children c LEFT JOIN parents p ON c.link = p.link AND c.v IS NOT DISTINCT FROM p.v
GROUP BY c.link
