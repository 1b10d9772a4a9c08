-- Test planned and observed teaching for facts that vary independently.
WITH judged(table_name, cells) AS (
    SELECT 'planned', [course, professor, classroom, textbook] FROM teaching_plans
    UNION SELECT 'staffing', [course, professor] FROM teaching_plans
    UNION SELECT 'observed', [course, professor, classroom] FROM enrollments
), rules(determinant, dependent, x, y) AS (VALUES
    ('course', 'professor', 1, 2), ('course', 'classroom', 1, 3), ('professor', 'classroom', 2, 3)
), determinant_groups AS (
    SELECT table_name, determinant, dependent, max(len(cells)) = 2 AS trivial, count(*) AS n_rows,
        count(DISTINCT [cells[y]]) * count(DISTINCT cells[:y - 1] || cells[y + 1:]) AS pairings
    FROM judged JOIN rules ON y <= len(cells)
    GROUP BY table_name, determinant, dependent, cells[x]
)
SELECT table_name, determinant, dependent, trivial, bool_and(pairings = n_rows) AS holds,
    max(n_rows) = 1 AS is_superkey, holds AND NOT trivial AND NOT is_superkey AS violates
FROM determinant_groups GROUP BY table_name, determinant, dependent, trivial
