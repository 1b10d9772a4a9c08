-- Number the links in enrollments once, then give the next numbers to those in the feed.
WITH sightings AS (
    SELECT student_id, course, false AS is_new, NULL AS arrived_at, NULL AS change_id
    FROM enrollments
    UNION ALL
    SELECT student_id, course, true, arrived_at, change_id
    FROM enrollment_changes WHERE op = 'upsert'
), links AS (
    SELECT * FROM sightings WHERE student_id IS NOT NULL AND course IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, course ORDER BY is_new, arrived_at, change_id) = 1
)
SELECT row_number() OVER (ORDER BY is_new, arrived_at, change_id, student_id, course) AS link_key,
    student_id, course, is_new
FROM links
