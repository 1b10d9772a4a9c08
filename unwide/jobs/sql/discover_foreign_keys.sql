-- Propose foreign keys between five tables from the values of their text and id columns.
WITH text_cells AS (
    SELECT 'enrollments' AS owner, * FROM (
        UNPIVOT (SELECT * EXCLUDE (student_id, course_start, course_end, recorded_at)
            FROM enrollments)
        ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL
    SELECT 'tutoring' AS owner, * FROM (
        UNPIVOT (SELECT * EXCLUDE (student_id, weekly_minutes) FROM tutoring)
        ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL
    SELECT 'faculty' AS owner, * FROM (
        UNPIVOT (SELECT * EXCLUDE (staff_id, hired_on) FROM faculty)
        ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL
    SELECT 'teaching_plans' AS owner, * FROM (
        UNPIVOT (SELECT * FROM teaching_plans)
        ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL
    SELECT 'teaching_rights' AS owner, * FROM (
        UNPIVOT (SELECT * FROM teaching_rights)
        ON COLUMNS(*) INTO NAME column_name VALUE v)
), cells AS (
    SELECT 'text' AS kind, * FROM text_cells
    UNION ALL SELECT 'id', 'enrollments', 'student_id', student_id::VARCHAR FROM enrollments
    UNION ALL SELECT 'id', 'tutoring', 'student_id', student_id::VARCHAR FROM tutoring
    UNION ALL SELECT 'id', 'faculty', 'staff_id', staff_id::VARCHAR FROM faculty
), column_values AS (
    SELECT kind, owner, owner || '.' || column_name AS full_name, v,
        count(*) OVER w AS n_values, max(count(*)) OVER w = 1 AS is_unique
    FROM cells WHERE v IS NOT NULL GROUP BY kind, owner, column_name, v
    WINDOW w AS (PARTITION BY owner, column_name)
)
SELECT c.full_name AS child, p.full_name AS parent, c.n_values AS child_values,
    count(*) AS matched_values, p.is_unique AS parent_unique
FROM column_values c JOIN column_values p ON c.kind = p.kind AND c.v = p.v AND c.owner <> p.owner
GROUP BY ALL HAVING 10 * count(*) >= 9 * child_values
