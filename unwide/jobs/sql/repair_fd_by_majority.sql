-- Put each room in its commonest building, storing the repaired table and a log of changes.
WITH chosen AS (
    SELECT classroom, building FROM enrollments WHERE building IS NOT NULL
    GROUP BY classroom, building
    QUALIFY row_number() OVER (PARTITION BY classroom ORDER BY count(*) DESC, building) = 1
)
SELECT student_id, course, e.classroom, e.building AS old_building, c.building,
    e.building IS DISTINCT FROM c.building AS changed
FROM enrollments e LEFT JOIN chosen c ON e.classroom IS NOT DISTINCT FROM c.classroom
