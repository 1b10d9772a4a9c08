-- Turn the major recorded with each enrollment into periods per student.
WITH instants AS (
    SELECT student_id, recorded_at, max(major) AS major FROM enrollments
    WHERE student_id IS NOT NULL AND major IS NOT NULL AND recorded_at IS NOT NULL
    GROUP BY student_id, recorded_at
), starts AS (
    SELECT * FROM instants
    QUALIFY major IS DISTINCT FROM lag(major) OVER (PARTITION BY student_id ORDER BY recorded_at)
)
SELECT student_id, major, recorded_at AS valid_from,
    lead(recorded_at) OVER (PARTITION BY student_id ORDER BY recorded_at) AS valid_to
FROM starts
