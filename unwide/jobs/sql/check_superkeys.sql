-- Test whether proposed column sets identify the rows of three tables.
WITH sizes(relation_name, column_list, n) AS (
    SELECT 'enrollments', 'student_id', count(*)
    FROM enrollments GROUP BY student_id
    UNION ALL
    SELECT 'enrollments', 'course', count(*)
    FROM enrollments GROUP BY course
    UNION ALL
    SELECT 'enrollments', 'student_id,course', count(*)
    FROM enrollments GROUP BY student_id, course
    UNION ALL
    SELECT 'enrollments', 'student_id,course,recorded_at', count(*)
    FROM enrollments GROUP BY student_id, course, recorded_at
    UNION ALL
    SELECT 'faculty', 'staff_id', count(*)
    FROM faculty GROUP BY staff_id
    UNION ALL
    SELECT 'faculty', 'professor', count(*)
    FROM faculty GROUP BY professor
    UNION ALL
    SELECT 'export_lines', 'file_id,line_no', count(*)
    FROM export_lines GROUP BY file_id, line_no
)
SELECT relation_name, column_list, sum(n)::BIGINT AS n_rows, count(*) AS n_groups,
    count(*) FILTER (n > 1) AS duplicate_groups, max(n) AS max_group_rows,
    duplicate_groups = 0 AS is_superkey
FROM sizes GROUP BY relation_name, column_list
