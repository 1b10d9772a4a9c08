-- Find the dependencies that at most one in twenty enrollments breaks.
-- A row is held as a list of cells, so that one statement can try many sets of columns.
-- The recursion takes one candidate at a time, which keeps memory use low.
WITH RECURSIVE headers(relation_name, header) AS (VALUES
    ('enrollments', ['student_id', 'course', 'professor', 'course_start', 'classroom', 'building',
        'major', 'grade'])
), judged(relation_name, cells) AS MATERIALIZED (
    SELECT 'enrollments',
        [student_id::VARCHAR, course, professor, course_start::VARCHAR, classroom,
        building, major, grade]
    FROM enrollments
), subsets AS (
    SELECT relation_name, mask, (1 << len(header)) - 1 AS everything,
        [i FOR i IN range(1, len(header) + 1) IF mask >> (i - 1) & 1 = 1] AS positions,
        array_to_string(list_select(header, positions), ',') AS column_list
    FROM headers, unnest(range(0, 1 << len(header))) AS t(mask)
), candidates AS MATERIALIZED (
    SELECT row_number() OVER () AS turn, mask, positions, column_list, i
    FROM subsets, range(1, 9) AS t(i)
    WHERE bit_count(mask) BETWEEN 1 AND 2 AND mask >> (i - 1) & 1 = 0
), tested(turn, rows_to_remove, n_rows) AS (
    SELECT 0::BIGINT, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT turn, sum(n - commonest), sum(n)
    FROM (
        SELECT turn, sum(n) AS n, max(n) AS commonest
        FROM (
            SELECT c.turn, cells[positions[1]] AS a, cells[positions[2]] AS b, count(*) AS n
            FROM tested JOIN candidates c ON c.turn = tested.turn + 1, judged
            GROUP BY c.turn, a, b, cells[i])
        GROUP BY turn, a, b)
    GROUP BY turn
), nearly AS (
    SELECT * FROM tested JOIN candidates USING (turn) WHERE 20 * rows_to_remove <= n_rows
)
SELECT column_list AS determinant, header[i] AS dependent, rows_to_remove,
    rows_to_remove / n_rows AS error_share
FROM headers, nearly h ANTI JOIN nearly inside
    ON h.i = inside.i AND inside.mask | h.mask = h.mask AND inside.mask <> h.mask
