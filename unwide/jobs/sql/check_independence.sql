-- Test whether plans, rights, or majors with grades are just every pairing of two parts.
-- A row is held as a list of cells, so that one statement can try many sets of columns.
WITH headers(relation_name, header) AS (VALUES
    ('teaching_plans', ['course', 'professor', 'classroom', 'textbook']),
    ('teaching_rights', ['professor', 'course', 'campus']),
    ('enrollments', ['major', 'grade'])
), judged(relation_name, cells) AS (
    SELECT DISTINCT 'teaching_plans',
        [course, professor, classroom, textbook]
    FROM teaching_plans
    UNION
    SELECT DISTINCT 'teaching_rights',
        [professor, course, campus]
    FROM teaching_rights
    UNION
    SELECT DISTINCT 'enrollments',
        [major, grade]
    FROM enrollments
), subsets AS (
    SELECT relation_name, mask, (1 << len(header)) - 1 AS everything,
        [i FOR i IN range(1, len(header) + 1) IF mask >> (i - 1) & 1 = 1] AS positions,
        array_to_string(list_select(header, positions), ',') AS column_list
    FROM headers, unnest(range(0, 1 << len(header))) AS t(mask)
), sizes AS (
    SELECT relation_name, mask, everything, column_list, count(*) AS n_rows,
        count(DISTINCT list_select(cells, positions)) AS n
    FROM subsets JOIN judged USING (relation_name) GROUP BY ALL
)
SELECT a.relation_name, a.column_list, a.n AS n_left, b.n AS n_right, a.n_rows,
    a.n * b.n = a.n_rows AS independent
FROM sizes a JOIN sizes b ON a.relation_name = b.relation_name AND a.mask + b.mask = a.everything
WHERE a.mask & 1 = 1 AND b.mask > 0
