-- List the enrollments of courses with several professors and of rooms in several buildings.
SELECT 'course -> professor' AS dependency, student_id, course, professor, classroom, building,
    count(*) OVER (PARTITION BY course) AS group_rows,
    count(*) OVER (PARTITION BY course, professor) AS agreeing_rows
FROM enrollments QUALIFY agreeing_rows < group_rows
UNION ALL
SELECT 'classroom -> building' AS dependency, student_id, course, professor, classroom, building,
    count(*) OVER (PARTITION BY classroom) AS group_rows,
    count(*) OVER (PARTITION BY classroom, building) AS agreeing_rows
FROM enrollments QUALIFY agreeing_rows < group_rows
