-- List the enrollments that splitting student, course and professor into pairs would invent.
WITH judged AS (
    SELECT DISTINCT student_id, course, professor FROM enrollments
), rejoined AS (
    SELECT x.student_id, x.course, y.professor
    FROM (SELECT DISTINCT student_id, course FROM judged) x
    JOIN (SELECT DISTINCT course, professor FROM judged) y
        ON x.course IS NOT DISTINCT FROM y.course
    SEMI JOIN judged z
        ON x.student_id IS NOT DISTINCT FROM z.student_id
        AND y.professor IS NOT DISTINCT FROM z.professor
)
SELECT * FROM rejoined EXCEPT SELECT * FROM judged
