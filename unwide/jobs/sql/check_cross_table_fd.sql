-- List the courses whose professors belong to more than one department.
SELECT course, count(DISTINCT [e.professor]) AS n_professors,
    list(DISTINCT dept ORDER BY dept NULLS FIRST) AS depts
FROM (SELECT DISTINCT course, professor FROM enrollments) e
JOIN faculty f ON e.professor IS NOT DISTINCT FROM f.professor
GROUP BY course HAVING count(DISTINCT [dept]) > 1
