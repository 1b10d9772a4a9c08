-- Move each tutor's office out of tutoring, unless some tutor has two.
WITH tested AS (
    SELECT count(DISTINCT [tutor]) = count(DISTINCT (tutor, tutor_office)) AS holds FROM tutoring
)
SELECT 'student_id_subject_table' AS table_name,
    tutoring.* REPLACE (if(holds, NULL, tutor_office) AS tutor_office)
FROM tutoring, tested
UNION BY NAME
SELECT 'tutor_table' AS table_name, tutor, tutor_office FROM tutoring, tested WHERE holds
