-- Show month by month how many students, courses and rooms came to break their rule.
WITH pairs(dependency, lhs, rhs, recorded_at) AS (
    SELECT 'classroom -> building', classroom, building, recorded_at FROM enrollments
    UNION ALL
    SELECT 'student_id -> major', student_id::VARCHAR, major, recorded_at FROM enrollments
    UNION ALL
    SELECT 'course -> professor', course, professor, recorded_at FROM enrollments
), dated AS (
    SELECT DISTINCT dependency, lhs, rhs, date_trunc('month', recorded_at)::DATE AS month_start
    FROM pairs WHERE recorded_at IS NOT NULL
), breaks AS (
    SELECT dependency, list(debut ORDER BY debut)[2] AS broken_in
    FROM (SELECT dependency, lhs, min(month_start) AS debut FROM dated
        GROUP BY dependency, lhs, rhs)
    GROUP BY dependency, lhs
), months AS (
    SELECT dependency, month_start, count(*) AS n_groups,
        count(*) FILTER (n > 1) AS violating_groups
    FROM (SELECT dependency, month_start, lhs, count(*) AS n FROM dated GROUP BY ALL)
    GROUP BY ALL
)
SELECT dependency, month_start, n_groups, violating_groups,
    count(*) FILTER (broken_in = month_start) AS newly_broken,
    count(*) FILTER (broken_in <= month_start) AS broken_so_far
FROM months JOIN breaks USING (dependency) GROUP BY ALL
