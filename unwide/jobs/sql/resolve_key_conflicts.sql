-- Keep the latest recording of each student and course, and set the other rows aside.
SELECT * EXCLUDE (copies), (sum(copies) OVER pair)::BIGINT AS n_rows,
    count(*) OVER pair AS n_versions
FROM (SELECT *, count(*) AS copies FROM enrollments GROUP BY ALL)
WHERE student_id IS NOT NULL AND course IS NOT NULL
WINDOW pair AS (PARTITION BY student_id, course)
QUALIFY row_number() OVER (PARTITION BY student_id, course ORDER BY
    recorded_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
    professor DESC NULLS LAST, professor_email DESC NULLS LAST,
    course_start DESC NULLS LAST, course_end DESC NULLS LAST, classroom DESC NULLS LAST,
    building DESC NULLS LAST, major DESC NULLS LAST, grade DESC NULLS LAST,
    remarks DESC NULLS LAST) = 1
