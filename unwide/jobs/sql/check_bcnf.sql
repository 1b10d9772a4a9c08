-- Test tutoring and three proposed pieces of it for Boyce-Codd form.
-- A row is held as a list of cells, so that one statement can try many sets of columns.
WITH headers(relation_name, header) AS (VALUES
    ('tutoring', ['student_id', 'subject', 'tutor', 'weekly_minutes', 'tutor_office', 'division'])
), judged(relation_name, cells) AS (
    SELECT DISTINCT 'tutoring',
        [student_id::VARCHAR, subject, tutor, weekly_minutes::VARCHAR, tutor_office,
        division]
    FROM tutoring
), pieces(table_name, members) AS (VALUES
    ('whole', [1, 2, 3, 4, 5, 6]), ('assignments', [1, 2, 3]),
    ('tutors', [2, 3, 5, 6]), ('lessons', [1, 3, 4])
), rules(determinant, dependent) AS (VALUES
    ('student_id,subject', 'tutor'), ('student_id,tutor', 'weekly_minutes'),
    ('tutor', 'subject'), ('tutor', 'tutor_office'), ('subject', 'division')
), placed AS (
    SELECT determinant, dependent,
        [list_position(header, x) FOR x IN string_split(determinant, ',')] AS lhs,
        lhs || [list_position(header, dependent)] AS both_sides
    FROM rules, headers
), counted AS (
    SELECT table_name, determinant, dependent,
        count(DISTINCT list_select(cells, members)) AS n_rows,
        count(DISTINCT list_select(cells, lhs)) AS n_groups,
        count(DISTINCT list_select(cells, both_sides)) AS n_pairs
    FROM pieces JOIN placed ON list_has_all(members, both_sides), judged
    GROUP BY ALL
)
SELECT table_name, determinant, dependent, n_groups = n_pairs AS holds,
    n_rows - n_groups AS redundant_rows, redundant_rows = 0 AS is_superkey,
    holds AND NOT is_superkey AS violates
FROM counted
