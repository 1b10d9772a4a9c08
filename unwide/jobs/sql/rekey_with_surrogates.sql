-- Replace four natural keys of enrollments by integers, storing the lookups that lead back.
SELECT DISTINCT
    if(student_id IS NULL, NULL, dense_rank() OVER (ORDER BY student_id NULLS LAST)) AS student_key,
    if(course IS NULL, NULL, dense_rank() OVER (ORDER BY course NULLS LAST)) AS course_key,
    if(professor IS NULL, NULL, dense_rank() OVER (ORDER BY professor NULLS LAST)) AS professor_key,
    if(classroom IS NULL, NULL, dense_rank() OVER (ORDER BY classroom NULLS LAST)) AS classroom_key,
    grade
FROM enrollments
