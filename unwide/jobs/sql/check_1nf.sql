-- Find the nested, listed and mixed-type columns of the profiles and the catalog.
WITH kinds AS (
    SELECT CASE WHEN json_valid(aid_json)
        THEN regexp_replace(nullif(json_type(aid_json), 'NULL'), 'U?BIGINT|DOUBLE', 'NUMBER')
            END AS kind
    FROM student_profiles
), profiles AS (
    SELECT 0::BIGINT AS student_id, count(address) AS address, count(clubs) AS clubs,
        count(guardians) AS guardians, count(scores) AS scores,
        (SELECT count(*) FROM kinds WHERE kind IN ('ARRAY', 'OBJECT')) AS aid_json
    FROM student_profiles
), counted AS (
    SELECT 'student_profiles' AS relation_name, column_name, non_atomic_cells,
        column_name = 'aid_json' AND (SELECT count(DISTINCT kind) > 1 FROM kinds) AS mixed_types
    FROM profiles UNPIVOT (non_atomic_cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'course_listings', column_name,
        count(*) FILTER (column_name IN ('professors', 'classrooms', 'textbooks') AND v LIKE '%,%'),
        false
    FROM course_listings UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
)
SELECT *, non_atomic_cells > 0 OR mixed_types AS violates FROM counted
