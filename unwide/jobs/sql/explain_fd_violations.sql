-- Sort violations into missing values, spelling differences and real conflicts.
WITH pairs(dependency, lhs, rhs) AS (
    SELECT 'classroom -> building', classroom, building FROM enrollments
    UNION ALL
    SELECT 'student_id -> major', student_id::VARCHAR, major FROM enrollments
    UNION ALL
    SELECT 'course -> professor', course, professor FROM enrollments
)
SELECT dependency, lhs AS determinant_value, count(DISTINCT rhs) AS n_values,
    count(DISTINCT translate(regexp_replace(rhs, '[ \t\r\n]', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS n_folded,
    bool_or(rhs IS NULL) AS has_null,
    CASE WHEN n_values = 1 THEN 'missing' WHEN n_folded = 1 THEN 'spelling' ELSE 'conflict'
        END AS cause
FROM pairs GROUP BY dependency, lhs HAVING count(DISTINCT [rhs]) > 1
