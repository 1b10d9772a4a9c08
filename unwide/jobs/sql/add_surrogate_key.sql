-- Number the students in the order in which they were first recorded.
SELECT row_number() OVER (ORDER BY min(recorded_at) NULLS LAST, student_id NULLS LAST,
        first_name NULLS LAST, last_name NULLS LAST) AS student_key,
    student_id, first_name, last_name, min(recorded_at) AS first_recorded_at
FROM enrollments GROUP BY student_id, first_name, last_name
