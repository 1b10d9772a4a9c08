-- Split teaching rights into their three column pairs, unless that would invent rights.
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
)
SELECT 'professor_course_campus_table' AS table_name, professor, course, campus
FROM judged, by_three WHERE NOT three_ways
UNION SELECT 'professor_course_table', professor, course, NULL FROM judged, by_three
    WHERE three_ways
UNION SELECT 'course_campus_table', NULL, course, campus FROM judged, by_three WHERE three_ways
UNION SELECT 'professor_campus_table', professor, NULL, campus FROM judged, by_three
    WHERE three_ways
