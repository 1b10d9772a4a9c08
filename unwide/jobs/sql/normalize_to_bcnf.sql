-- Split tutoring, whose keys overlap, until every determinant identifies a row.
WITH judged AS (
    SELECT DISTINCT * FROM tutoring
), by_subject AS (
    SELECT count(DISTINCT [subject]) = count(DISTINCT (subject, division))
        AND count(DISTINCT [subject]) < count(*) AS divisions
    FROM judged
), remainder AS (
    SELECT DISTINCT judged.* REPLACE (if(divisions, NULL, division) AS division)
    FROM judged, by_subject
), by_tutor AS (
    SELECT count(DISTINCT [tutor]) < count(*) AS repeats,
        repeats AND count(DISTINCT [tutor]) = count(DISTINCT (tutor, subject)) AS subjects,
        repeats AND count(DISTINCT [tutor]) = count(DISTINCT (tutor, tutor_office)) AS offices
    FROM remainder
)
SELECT if(subjects, 'student_id_tutor_table', 'student_id_subject_table') AS table_name,
    student_id, if(subjects, NULL, subject) AS subject, tutor, weekly_minutes,
    if(offices, NULL, tutor_office) AS tutor_office, division
FROM remainder, by_tutor
UNION BY NAME
SELECT 'subject_table' AS table_name, subject, division FROM judged, by_subject WHERE divisions
UNION BY NAME
SELECT 'tutor_table' AS table_name, if(subjects, subject, NULL) AS subject, tutor,
    if(offices, tutor_office, NULL) AS tutor_office
FROM remainder, by_tutor WHERE subjects OR offices
