-- Tutoring in third normal form, where no column of a true candidate key leaves the main table.
WITH judged AS (
    SELECT DISTINCT * FROM tutoring
), passes AS (
    SELECT
        count(DISTINCT (student_id, tutor)) = count(*) AS by_tutor,
        count(DISTINCT (student_id, subject)) = count(*) AS by_subject,
        count(DISTINCT (student_id, division)) = count(*) AS by_division,
        count(DISTINCT [tutor]) = count(DISTINCT (tutor, subject))
            AND count(DISTINCT [tutor]) < count(*) AND NOT by_subject AS subjects,
        count(DISTINCT [tutor]) = count(DISTINCT (tutor, tutor_office))
            AND count(DISTINCT [tutor]) < count(*) AS offices,
        count(DISTINCT [subject]) = count(DISTINCT (subject, division))
            AND count(DISTINCT [subject]) < count(*) AND NOT by_division AS divisions
    FROM judged
)
SELECT
    CASE WHEN by_tutor THEN 'student_id_tutor_table' WHEN by_subject THEN 'student_id_subject_table'
        WHEN by_division THEN 'student_id_division_table' ELSE 'student_id_tutor_table'
    END AS table_name,
    student_id, if(subjects, NULL, subject) AS subject, tutor, weekly_minutes,
    if(offices, NULL, tutor_office) AS tutor_office, if(divisions, NULL, division) AS division
FROM judged, passes
UNION BY NAME
SELECT 'tutor_table' AS table_name, tutor, if(subjects, subject, NULL) AS subject,
    if(offices, tutor_office, NULL) AS tutor_office
FROM judged, passes WHERE subjects OR offices
UNION BY NAME
SELECT 'subject_table' AS table_name, subject, division FROM judged, passes WHERE divisions
