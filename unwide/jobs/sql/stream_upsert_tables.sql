-- Keep four narrow tables current from wide changes that come late, twice or out of order.
SELECT table_name, student_id, first_name, last_name, course, professor, professor_email,
    course_start, course_end, classroom
FROM (
    SELECT 'student_id_table' AS table_name, student_id, first_name, last_name
    FROM enrollment_changes
    WHERE op = 'upsert' AND student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id
        ORDER BY changed_at DESC, change_id DESC) = 1
    UNION ALL BY NAME
    SELECT 'course_table' AS table_name, course, course_start, course_end
    FROM enrollment_changes
    WHERE op = 'upsert' AND course IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY course
        ORDER BY changed_at DESC, change_id DESC) = 1
    UNION ALL BY NAME
    SELECT 'professor_table' AS table_name, professor, professor_email
    FROM enrollment_changes
    WHERE op = 'upsert' AND professor IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY professor
        ORDER BY changed_at DESC, change_id DESC) = 1
    UNION ALL BY NAME
    SELECT 'student_id_course_table' AS table_name, student_id, course, professor, classroom
    FROM enrollment_changes
    WHERE op IN ('upsert', 'delete') AND student_id IS NOT NULL AND course IS NOT NULL
    QUALIFY op = 'upsert' AND row_number() OVER (PARTITION BY student_id, course
        ORDER BY changed_at DESC, change_id DESC) = 1
)
