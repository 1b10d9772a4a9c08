-- Store a table per declared determinant, with its key and foreign keys in the manifest.
SELECT 'student_id_table' AS table_name, student_id, first_name, last_name FROM enrollments
UNION BY NAME
SELECT 'course_table' AS table_name, course, course_start, course_end, professor AS professor_fk
FROM enrollments
UNION BY NAME
SELECT 'professor_table' AS table_name, professor, professor_email FROM enrollments
