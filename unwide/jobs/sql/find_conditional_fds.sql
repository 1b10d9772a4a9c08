-- Find the start dates, buildings and majors within which two failing dependencies hold.
WITH slices AS (
    UNPIVOT (
        SELECT course, professor, classroom, course_start::VARCHAR AS course_start, building, major
        FROM enrollments)
    ON course_start, building, major INTO NAME condition_column VALUE condition_value
), pairs(dependency, lhs, rhs, condition_column, condition_value) AS (
    SELECT 'course -> professor', course, professor, condition_column, condition_value FROM slices
    UNION ALL
    SELECT 'professor -> classroom', professor, classroom, condition_column, condition_value
        FROM slices
)
SELECT dependency, condition_column, condition_value, count(*) AS n_rows,
    count(DISTINCT [lhs]) AS n_groups
FROM pairs GROUP BY ALL HAVING n_groups = count(DISTINCT [lhs, rhs]) AND n_rows > n_groups
