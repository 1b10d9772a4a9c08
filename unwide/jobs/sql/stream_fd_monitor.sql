-- Report the surnames, end dates and addresses on which the change feed contradicts itself.
WITH upserts AS (
    SELECT DISTINCT * FROM enrollment_changes WHERE op = 'upsert'
), pairs(dependency, lhs, rhs, changed_at) AS (
    SELECT 'student_id -> last_name', student_id::VARCHAR, last_name, changed_at FROM upserts
    UNION ALL
    SELECT 'course -> course_end', course, course_end::VARCHAR, changed_at FROM upserts
    UNION ALL
    SELECT 'professor -> professor_email', professor, professor_email, changed_at FROM upserts
)
SELECT dependency, lhs AS determinant_value, count(*) AS n_values,
    list(since ORDER BY since)[2] AS broken_at
FROM (SELECT dependency, lhs, rhs, min(changed_at) AS since FROM pairs GROUP BY ALL)
GROUP BY dependency, lhs HAVING count(*) > 1
