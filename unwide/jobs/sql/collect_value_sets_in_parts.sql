-- List all students of each course, in rows of a hundred, however large the course.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY course ORDER BY student_id NULLS FIRST) - 1 AS place
    FROM (SELECT DISTINCT course, student_id FROM enrollments)
)
SELECT course, 1 + place // 100 AS part, list(student_id ORDER BY place) AS value_set,
    count(*) AS n_values
FROM numbered GROUP BY ALL
