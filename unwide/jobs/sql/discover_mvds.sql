-- Find the lossless two-way splits of plans, rights and tutoring.
-- A row is held as a list of cells, so that one statement can try many sets of columns.
WITH headers(relation_name, header) AS (VALUES
    ('teaching_plans', ['course', 'professor', 'classroom', 'textbook']),
    ('teaching_rights', ['professor', 'course', 'campus']),
    ('tutoring', ['student_id', 'subject', 'tutor', 'weekly_minutes', 'tutor_office', 'division'])
), judged(relation_name, cells) AS (
    SELECT DISTINCT 'teaching_plans',
        [course, professor, classroom, textbook]
    FROM teaching_plans
    UNION
    SELECT DISTINCT 'teaching_rights',
        [professor, course, campus]
    FROM teaching_rights
    UNION
    SELECT DISTINCT 'tutoring',
        [student_id::VARCHAR, subject, tutor, weekly_minutes::VARCHAR, tutor_office,
        division]
    FROM tutoring
), subsets AS (
    SELECT relation_name, mask, (1 << len(header)) - 1 AS everything,
        [i FOR i IN range(1, len(header) + 1) IF mask >> (i - 1) & 1 = 1] AS positions,
        array_to_string(list_select(header, positions), ',') AS column_list
    FROM headers, unnest(range(0, 1 << len(header))) AS t(mask)
), candidates AS MATERIALIZED (
    SELECT relation_name, x.column_list AS determinant, a.column_list AS left_side,
        b.column_list AS right_side, x.positions AS shared, a.positions AS one, b.positions AS other
    FROM subsets x JOIN subsets a USING (relation_name) JOIN subsets b USING (relation_name)
    WHERE bit_count(x.mask) BETWEEN 1 AND 2 AND x.mask & a.mask = 0
        AND b.mask = x.everything - x.mask - a.mask AND a.positions[1] < b.positions[1]
), determinant_groups AS (
    SELECT relation_name, determinant, left_side, right_side, count(*) AS n_rows,
        count(DISTINCT list_select(cells, one)) AS y, count(DISTINCT list_select(cells, other)) AS z
    FROM candidates JOIN judged USING (relation_name)
    GROUP BY relation_name, determinant, left_side, right_side, list_select(cells, shared)
)
SELECT relation_name, determinant, left_side, right_side, max(y) = 1 OR max(z) = 1 AS functional
FROM determinant_groups GROUP BY ALL HAVING bool_and(y * z = n_rows)
