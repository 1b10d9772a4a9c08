-- Split teaching rights two ways if that is lossless, else three ways if that is.
WITH judged AS (
    SELECT DISTINCT * FROM teaching_rights
), rejoined AS (
    SELECT x.professor, x.course, y.campus
    FROM (SELECT DISTINCT professor, course FROM judged) x
    JOIN (SELECT DISTINCT course, campus FROM judged) y
        ON x.course IS NOT DISTINCT FROM y.course
    SEMI JOIN judged z
        ON x.professor IS NOT DISTINCT FROM z.professor
        AND y.campus IS NOT DISTINCT FROM z.campus
), by_three AS (
    SELECT (SELECT count(*) FROM rejoined) = (SELECT count(*) FROM judged) AS three_ways
), by_two AS (
    SELECT coalesce(bool_and(holds) AND bool_or(repeats), false) AS two_ways
    FROM (
        SELECT count(*) > 1 AS repeats,
            count(DISTINCT [professor]) * count(DISTINCT [campus]) = count(*) AS holds
        FROM judged GROUP BY course)
)
SELECT 'professor_course_campus_table' AS table_name, professor, course, campus
FROM judged, by_two, by_three WHERE NOT two_ways AND NOT three_ways
UNION
SELECT 'professor_course_table', professor, course, NULL
FROM judged, by_two, by_three WHERE two_ways OR three_ways
UNION
SELECT 'course_campus_table', NULL, course, campus
FROM judged, by_two, by_three WHERE two_ways OR three_ways
UNION
SELECT 'professor_campus_table', professor, NULL, campus
FROM judged, by_two, by_three WHERE three_ways AND NOT two_ways
