-- Measure what moving students, courses, professors and rooms out of enrollments would save.
WITH entities(determinant, lhs, key_bytes, other_bytes, copies) AS (
    SELECT 'student_id', [student_id::VARCHAR], if(student_id IS NULL, 0, 8),
        strlen(concat(first_name, last_name)), count(*)
    FROM enrollments GROUP BY student_id, first_name, last_name
    UNION ALL
    SELECT 'course', [course], strlen(concat(course)),
        4 * list_count([course_start, course_end]), count(*)
    FROM enrollments GROUP BY course, course_start, course_end
    UNION ALL
    SELECT 'professor', [professor], strlen(concat(professor)),
        strlen(concat(professor_email)), count(*)
    FROM enrollments GROUP BY professor, professor_email
    UNION ALL
    SELECT 'classroom', [classroom], strlen(concat(classroom)), strlen(concat(building)), count(*)
    FROM enrollments GROUP BY classroom, building
)
SELECT determinant, count(*) AS entity_rows, sum(other_bytes * copies)::BIGINT AS bytes_before,
    sum(key_bytes + other_bytes)::BIGINT AS bytes_after, bytes_before - bytes_after AS bytes_saved,
    max(copies) AS max_copies, count(DISTINCT lhs) = count(*) AS holds
FROM entities GROUP BY determinant
