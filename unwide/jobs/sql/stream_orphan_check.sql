-- Set aside the upserts with an unknown student, course or professor, and list those values.
WITH upserts AS (
    SELECT DISTINCT * FROM enrollment_changes WHERE op = 'upsert'
)
SELECT change_id, 'student_id' AS column_name, student_id::VARCHAR AS missing_value
FROM upserts ANTI JOIN student_profiles USING (student_id) WHERE student_id IS NOT NULL
UNION ALL
SELECT change_id, 'course' AS column_name, course::VARCHAR AS missing_value
FROM upserts ANTI JOIN course_listings USING (course) WHERE course IS NOT NULL
UNION ALL
SELECT change_id, 'professor' AS column_name, professor::VARCHAR AS missing_value
FROM upserts ANTI JOIN faculty USING (professor) WHERE professor IS NOT NULL
