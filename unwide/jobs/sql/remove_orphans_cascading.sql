-- Set aside orphaned plans, then the enrollments and the tutoring that this leaves orphaned.
WITH plans AS (
    SELECT course, professor, CASE
        WHEN course IS NOT NULL
            AND NOT EXISTS (FROM course_listings l WHERE l.course = p.course) THEN 'no_course'
        WHEN professor IS NOT NULL
            AND NOT EXISTS (FROM faculty f WHERE f.professor = p.professor) THEN 'no_professor'
        ELSE 'kept' END AS outcome
    FROM teaching_plans p
), enrolled AS (
    SELECT student_id, CASE
        WHEN student_id IS NOT NULL
            AND NOT EXISTS (FROM student_profiles s WHERE s.student_id = e.student_id)
            THEN 'no_student'
        WHEN course IS NOT NULL AND professor IS NOT NULL AND NOT EXISTS (
            FROM plans p
                WHERE p.outcome = 'kept' AND p.course = e.course AND p.professor = e.professor)
            THEN 'no_plan'
        ELSE 'kept' END AS outcome
    FROM enrollments e
), tutored AS (
    SELECT CASE
        WHEN tutor IS NOT NULL
            AND NOT EXISTS (FROM faculty f WHERE f.professor = t.tutor) THEN 'no_professor'
        WHEN student_id IS NOT NULL
            AND NOT EXISTS (FROM enrolled e
                WHERE e.outcome = 'kept' AND e.student_id = t.student_id)
            THEN 'no_enrollment'
        ELSE 'kept' END AS outcome
    FROM tutoring t
)
SELECT 'teaching_plans' AS relation_name, outcome, count(*) AS n_rows FROM plans GROUP BY outcome
UNION ALL SELECT 'enrollments', outcome, count(*) FROM enrolled GROUP BY outcome
UNION ALL SELECT 'tutoring', outcome, count(*) FROM tutored GROUP BY outcome
