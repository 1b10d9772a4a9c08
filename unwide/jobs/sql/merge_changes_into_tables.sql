-- Load four narrow tables from enrollments, merge the change feed into them and return them.
WITH records AS (
    SELECT *, 'upsert' AS op FROM enrollments UNION ALL BY NAME SELECT * FROM enrollment_changes
)
SELECT table_name, student_id, first_name, last_name, course, professor, professor_email,
    course_start, course_end, classroom
FROM (
    SELECT 'student_id_table' AS table_name, student_id, first_name, last_name
    FROM records
    WHERE op = 'upsert' AND student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id
        ORDER BY changed_at DESC NULLS LAST, change_id DESC, recorded_at DESC NULLS LAST,
        first_name DESC NULLS LAST, last_name DESC NULLS LAST) = 1
    UNION ALL BY NAME
    SELECT 'course_table' AS table_name, course, course_start, course_end
    FROM records
    WHERE op = 'upsert' AND course IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY course
        ORDER BY changed_at DESC NULLS LAST, change_id DESC, recorded_at DESC NULLS LAST,
        course_start DESC NULLS LAST, course_end DESC NULLS LAST) = 1
    UNION ALL BY NAME
    SELECT 'professor_table' AS table_name, professor, professor_email
    FROM records
    WHERE op = 'upsert' AND professor IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY professor
        ORDER BY changed_at DESC NULLS LAST, change_id DESC, recorded_at DESC NULLS LAST,
        professor_email DESC NULLS LAST) = 1
    UNION ALL BY NAME
    SELECT 'student_id_course_table' AS table_name, student_id, course, professor, classroom
    FROM records
    WHERE op IN ('upsert', 'delete') AND student_id IS NOT NULL AND course IS NOT NULL
    QUALIFY op = 'upsert' AND row_number() OVER (PARTITION BY student_id, course
        ORDER BY changed_at DESC NULLS LAST, change_id DESC, recorded_at DESC NULLS LAST,
        professor DESC NULLS LAST, classroom DESC NULLS LAST) = 1
)
