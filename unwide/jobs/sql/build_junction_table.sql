-- Store the numbered links of students, courses and professors, with their foreign keys.
SELECT row_number() OVER (
        ORDER BY student_id NULLS LAST, course NULLS LAST, professor NULLS LAST) AS junction_id,
    student_id AS student_id_fk, course AS course_fk, professor AS professor_fk
FROM (SELECT DISTINCT student_id, course, professor FROM enrollments)
