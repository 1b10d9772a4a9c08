-- Take the course catalog, with its three comma lists, to fourth normal form in one run.
WITH flat AS (
    SELECT DISTINCT course, title,
        regexp_replace(p, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS professor,
        regexp_replace(c, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS classroom,
        regexp_replace(t, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS textbook
    FROM course_listings,
        unnest(coalesce(string_split(professors, ','), [NULL])) AS ps(p),
        unnest(coalesce(string_split(classrooms, ','), [NULL])) AS cs(c),
        unnest(coalesce(string_split(textbooks, ','), [NULL])) AS ts(t)
), by_title AS (
    SELECT count(DISTINCT [course]) = count(DISTINCT (course, title))
        AND count(DISTINCT [course]) < count(*) AS titles
    FROM flat
), judged AS (
    SELECT DISTINCT flat.* REPLACE (if(titles, NULL, title) AS title) FROM flat, by_title
), by_professor AS (
    SELECT coalesce(bool_and(holds) AND bool_or(repeats), false) AS professors
    FROM (
        SELECT count(*) > 1 AS repeats,
            count(DISTINCT [professor]) * count(DISTINCT [title, classroom, textbook])
                = count(*) AS holds
        FROM judged GROUP BY course)
), remainder AS (
    SELECT DISTINCT judged.* REPLACE (if(professors, NULL, professor) AS professor)
    FROM judged, by_professor
), by_classroom AS (
    SELECT coalesce(bool_and(holds) AND bool_or(repeats), false) AS classrooms
    FROM (
        SELECT count(*) > 1 AS repeats,
            count(DISTINCT [classroom]) * count(DISTINCT [title, professor, textbook])
                = count(*) AS holds
        FROM remainder GROUP BY course)
)
SELECT concat('course_', if(professors, '', 'professor_'), if(classrooms, '', 'classroom_'),
        'textbook_table') AS table_name,
    course, title, professor, if(classrooms, NULL, classroom) AS classroom, textbook
FROM remainder, by_professor, by_classroom
UNION BY NAME
SELECT 'course_professor_table' AS table_name, course, professor
FROM judged, by_professor WHERE professors
UNION BY NAME
SELECT 'course_classroom_table' AS table_name, course, classroom
FROM remainder, by_classroom WHERE classrooms
UNION BY NAME
SELECT 'course_table' AS table_name, course, title FROM flat, by_title WHERE titles
