-- Show how many flat rows the catalog and the profiles would give, by each row's fanout.
WITH fanouts AS (
    SELECT 'course_listings' AS relation_name,
        coalesce(len(string_split(professors, ',')), 1)
            * coalesce(len(string_split(classrooms, ',')), 1)
            * coalesce(len(string_split(textbooks, ',')), 1) AS fanout
    FROM course_listings
    UNION ALL
    SELECT 'student_profiles',
        greatest(len(clubs), 1) * greatest(len(guardians), 1)
            * greatest(cardinality(scores)::BIGINT, 1)
    FROM student_profiles
)
SELECT relation_name, fanout, count(*) AS n_rows, fanout * count(*) AS flat_rows
FROM fanouts GROUP BY relation_name, fanout
