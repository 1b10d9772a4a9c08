-- Store five tables in two runs, the first stopping after two, and count what is stored.
SELECT 'student_id_table' AS table_name, 'student_id,first_name,last_name' AS column_list,
    'student_id' AS key_list, count(*) AS n_rows, count(DISTINCT [student_id]) AS n_keys
FROM (SELECT DISTINCT student_id, first_name, last_name FROM enrollments)
UNION ALL
SELECT 'course_table', 'course,course_start,course_end', 'course', count(*),
    count(DISTINCT [course])
FROM (SELECT DISTINCT course, course_start, course_end FROM enrollments)
UNION ALL
SELECT 'professor_table', 'professor,professor_email', 'professor', count(*),
    count(DISTINCT [professor])
FROM (SELECT DISTINCT professor, professor_email FROM enrollments)
UNION ALL
SELECT 'classroom_table', 'classroom,building', 'classroom', count(*), count(DISTINCT [classroom])
FROM (SELECT DISTINCT classroom, building FROM enrollments)
UNION ALL
SELECT 'student_id_course_table', 'student_id,course,professor,classroom,grade',
    'student_id,course',
    count(*), count(DISTINCT (student_id, course))
FROM (SELECT DISTINCT student_id, course, professor, classroom, grade FROM enrollments)
