-- Join the enrollments that match a plan with their course's title and credits.
SELECT e.*, title, credits
FROM (SELECT DISTINCT student_id, course, professor, classroom FROM enrollments) e
JOIN (SELECT DISTINCT course, professor, classroom FROM teaching_plans) p
    ON e.course IS NOT DISTINCT FROM p.course
    AND e.professor IS NOT DISTINCT FROM p.professor
    AND e.classroom IS NOT DISTINCT FROM p.classroom
JOIN (SELECT DISTINCT course, title, credits FROM course_listings) l
    ON e.course IS NOT DISTINCT FROM l.course
