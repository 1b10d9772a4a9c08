-- Test one three-way split of each of four tables.
WITH rights AS (
    SELECT DISTINCT * FROM teaching_rights
), teaching AS (
    SELECT DISTINCT course, professor, classroom FROM enrollments
), rights_rejoined AS (
    SELECT x.professor, x.course, y.campus
    FROM (SELECT DISTINCT professor, course FROM rights) x
    JOIN (SELECT DISTINCT course, campus FROM rights) y
        ON x.course IS NOT DISTINCT FROM y.course
    SEMI JOIN rights z
        ON x.professor IS NOT DISTINCT FROM z.professor
        AND y.campus IS NOT DISTINCT FROM z.campus
), teaching_rejoined AS (
    SELECT x.professor, x.course, y.classroom
    FROM (SELECT DISTINCT professor, course FROM teaching) x
    JOIN (SELECT DISTINCT course, classroom FROM teaching) y
        ON x.course IS NOT DISTINCT FROM y.course
    SEMI JOIN teaching z
        ON x.professor IS NOT DISTINCT FROM z.professor
        AND y.classroom IS NOT DISTINCT FROM z.classroom
), counted(relation_name, n_rows, joined) AS (
    SELECT 'teaching_rights', count(*), (SELECT count(*) FROM rights_rejoined) FROM rights
    UNION ALL
    SELECT 'enrollments', count(*), (SELECT count(*) FROM teaching_rejoined) FROM teaching
    UNION ALL
    SELECT 'teaching_plans', count(DISTINCT [professor, classroom, textbook]),
        count(DISTINCT [professor]) * count(DISTINCT [classroom]) * count(DISTINCT [textbook])
    FROM teaching_plans GROUP BY course
    UNION ALL
    SELECT 'faculty', count(DISTINCT faculty),
        count(DISTINCT [professor, professor_email]) * count(DISTINCT [dept, college, dean])
            * count(DISTINCT [hired_on])
    FROM faculty GROUP BY staff_id
)
SELECT relation_name, sum(n_rows)::BIGINT AS n_rows,
    sum(joined - n_rows)::DECIMAL(38, 0) AS spurious_rows, spurious_rows = 0 AS holds,
    relation_name = 'faculty' AS implied_by_keys,
    holds AND NOT implied_by_keys AND sum(n_rows) > 1 AS violates
FROM counted GROUP BY relation_name
