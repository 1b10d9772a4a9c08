-- Count the cells with commas in each text column of the catalog and of enrollments.
WITH cells AS (
    SELECT 'course_listings' AS relation_name, column_name, v
    FROM course_listings UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'enrollments', column_name, v
    FROM (SELECT * EXCLUDE (student_id, course_start, course_end, recorded_at) FROM enrollments)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT relation_name, column_name, count(v) AS n_cells,
    count(*) FILTER (contains(v, ',')) AS comma_cells,
    coalesce(max(len(string_split(v, ','))), 0) AS max_items,
    comma_cells > 0 AS is_multivalued
FROM cells GROUP BY relation_name, column_name
