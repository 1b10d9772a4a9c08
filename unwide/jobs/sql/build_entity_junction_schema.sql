-- Students, courses and professors with the dependents that hold, and the junction of the three.
WITH judged AS (
    SELECT DISTINCT student_id, first_name, last_name, course, professor, professor_email,
        course_start, course_end, classroom
    FROM enrollments
), passes AS (
    SELECT
        count(DISTINCT [student_id]) = count(DISTINCT (student_id, first_name)) AS firsts,
        count(DISTINCT [student_id]) = count(DISTINCT (student_id, last_name)) AS lasts,
        count(DISTINCT [course]) = count(DISTINCT (course, course_start)) AS starts,
        count(DISTINCT [course]) = count(DISTINCT (course, course_end)) AS ends,
        count(DISTINCT [course]) = count(DISTINCT (course, professor)) AS professors,
        count(DISTINCT [professor]) = count(DISTINCT (professor, professor_email)) AS emails
    FROM judged
), links AS (
    SELECT student_id AS student_id_fk, course AS course_fk, professor AS professor_fk,
        NULL::BIGINT AS student_id,
        if(firsts, NULL, first_name) AS first_name, if(lasts, NULL, last_name) AS last_name,
        NULL::VARCHAR AS course, NULL::VARCHAR AS professor,
        if(emails, NULL, professor_email) AS professor_email,
        if(starts, NULL, course_start) AS course_start, if(ends, NULL, course_end) AS course_end,
        classroom
    FROM judged, passes
)
SELECT 'junction_id_table' AS table_name,
    row_number() OVER (
        ORDER BY student_id_fk, course_fk, professor_fk, first_name, last_name, professor_email,
            course_start, course_end, classroom
    ) AS junction_id,
    *
FROM links
UNION BY NAME
SELECT 'student_id_table' AS table_name, student_id,
    if(firsts, first_name, NULL) AS first_name, if(lasts, last_name, NULL) AS last_name
FROM judged, passes
UNION BY NAME
SELECT 'course_table' AS table_name, course, if(professors, professor, NULL) AS professor_fk,
    if(starts, course_start, NULL) AS course_start, if(ends, course_end, NULL) AS course_end
FROM judged, passes
UNION BY NAME
SELECT 'professor_table' AS table_name, professor,
    if(emails, professor_email, NULL) AS professor_email
FROM judged, passes
