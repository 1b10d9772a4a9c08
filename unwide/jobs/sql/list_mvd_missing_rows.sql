-- List the enrollments missing for every professor of a course to teach all its students.
SELECT student_id, seats.course, professor, classroom
FROM (SELECT DISTINCT course, student_id, classroom FROM enrollments) seats
JOIN (SELECT DISTINCT course, professor FROM enrollments) staff
    ON seats.course IS NOT DISTINCT FROM staff.course
EXCEPT
SELECT student_id, course, professor, classroom FROM enrollments
