-- The normalized tables of enrollments and the complete upserts, designed from both at once.
WITH judged AS (
    SELECT student_id, first_name, last_name, course, professor, professor_email,
        course_start, course_end, classroom
    FROM enrollments
    UNION
    SELECT * EXCLUDE (change_id, op, changed_at, arrived_at)
    FROM enrollment_changes WHERE op = 'upsert' AND COLUMNS(*) IS NOT NULL
), passes AS (
    SELECT
        count(DISTINCT [student_id]) = count(DISTINCT (student_id, first_name)) AS firsts,
        count(DISTINCT [student_id]) = count(DISTINCT (student_id, last_name)) AS lasts,
        count(DISTINCT [course]) = count(DISTINCT (course, course_start)) AS starts,
        count(DISTINCT [course]) = count(DISTINCT (course, course_end)) AS ends,
        count(DISTINCT [course]) = count(DISTINCT (course, professor)) AS professors,
        count(DISTINCT [professor]) = count(DISTINCT (professor, professor_email)) AS emails
    FROM judged
)
SELECT 'student_id_course_table' AS table_name, student_id,
    if(firsts, NULL, first_name) AS first_name, if(lasts, NULL, last_name) AS last_name, course,
    if(professors, NULL, professor) AS professor,
    if(emails, NULL, professor_email) AS professor_email,
    if(starts, NULL, course_start) AS course_start, if(ends, NULL, course_end) AS course_end,
    classroom
FROM judged, passes
UNION BY NAME
SELECT 'student_id_table' AS table_name, student_id,
    if(firsts, first_name, NULL) AS first_name, if(lasts, last_name, NULL) AS last_name
FROM judged, passes WHERE firsts OR lasts
UNION BY NAME
SELECT 'course_table' AS table_name, course, if(professors, professor, NULL) AS professor,
    if(starts, course_start, NULL) AS course_start, if(ends, course_end, NULL) AS course_end
FROM judged, passes WHERE starts OR ends OR professors
UNION BY NAME
SELECT 'professor_table' AS table_name, professor, professor_email FROM judged, passes WHERE emails
