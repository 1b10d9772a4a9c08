-- List the teaching that took place unplanned, and the plans that never took place.
SELECT 'enrollments' AS side, * FROM (
    SELECT course, professor, classroom FROM enrollments
    EXCEPT SELECT course, professor, classroom FROM teaching_plans)
UNION ALL
SELECT 'teaching_plans', * FROM (
    SELECT course, professor, classroom FROM teaching_plans
    EXCEPT SELECT course, professor, classroom FROM enrollments)
