-- Find the students, courses, professors and rooms with at least 1% of all enrollments.
SELECT column_name, determinant_value, count(*) AS approx_rows
FROM (SELECT student_id::VARCHAR AS student_id, course, professor, classroom FROM enrollments)
    UNPIVOT INCLUDE NULLS (determinant_value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM enrollments)
