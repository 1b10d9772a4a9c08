-- Move out of enrollments what depends on only the student or only the course.
WITH judged AS (
    SELECT DISTINCT student_id, first_name, last_name, course, professor, professor_email,
        course_start, course_end, classroom
    FROM enrollments
), passes AS (
    SELECT
        count(DISTINCT [student_id]) = count(DISTINCT (student_id, first_name))
            AND count(DISTINCT [student_id]) < count(*) AS firsts,
        count(DISTINCT [student_id]) = count(DISTINCT (student_id, last_name))
            AND count(DISTINCT [student_id]) < count(*) AS lasts,
        count(DISTINCT [course]) = count(DISTINCT (course, course_start))
            AND count(DISTINCT [course]) < count(*) AS starts,
        count(DISTINCT [course]) = count(DISTINCT (course, course_end))
            AND count(DISTINCT [course]) < count(*) AS ends,
        count(DISTINCT [course]) = count(DISTINCT (course, professor))
            AND count(DISTINCT [course]) < count(*) AS professors,
        count(DISTINCT [professor]) = count(DISTINCT (professor, professor_email))
            AND count(DISTINCT [professor]) < count(*) AS emails
    FROM judged
)
SELECT 'student_id_course_table' AS table_name, student_id,
    if(firsts, NULL, first_name) AS first_name, if(lasts, NULL, last_name) AS last_name, course,
    if(professors, NULL, professor) AS professor,
    if(professors AND emails, NULL, professor_email) AS professor_email,
    if(starts, NULL, course_start) AS course_start, if(ends, NULL, course_end) AS course_end,
    classroom
FROM judged, passes
UNION BY NAME
SELECT 'student_id_table' AS table_name, student_id,
    if(firsts, first_name, NULL) AS first_name, if(lasts, last_name, NULL) AS last_name
FROM judged, passes WHERE firsts OR lasts
UNION BY NAME
SELECT 'course_table' AS table_name, course, if(professors, professor, NULL) AS professor,
    if(professors AND emails, professor_email, NULL) AS professor_email,
    if(starts, course_start, NULL) AS course_start, if(ends, course_end, NULL) AS course_end
FROM judged, passes WHERE starts OR ends OR professors
