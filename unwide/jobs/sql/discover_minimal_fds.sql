-- Find the dependencies that hold in enrollments, and write them as a dependency file.
-- A row is held as a list of cells, so that one statement can try many sets of columns.
-- The recursion takes one set at a time, which keeps memory use low.
WITH RECURSIVE headers AS (
    SELECT ['student_id', 'first_name', 'last_name', 'course', 'professor', 'professor_email',
        'course_start', 'course_end', 'classroom', 'building', 'major', 'grade'] AS header
), coded AS MATERIALIZED (
    SELECT DISTINCT
        dense_rank() OVER (ORDER BY student_id) AS c1,
        dense_rank() OVER (ORDER BY first_name) AS c2,
        dense_rank() OVER (ORDER BY last_name) AS c3,
        dense_rank() OVER (ORDER BY course) AS c4,
        dense_rank() OVER (ORDER BY professor) AS c5,
        dense_rank() OVER (ORDER BY professor_email) AS c6,
        dense_rank() OVER (ORDER BY course_start) AS c7,
        dense_rank() OVER (ORDER BY course_end) AS c8,
        dense_rank() OVER (ORDER BY classroom) AS c9,
        dense_rank() OVER (ORDER BY building) AS c10,
        dense_rank() OVER (ORDER BY major) AS c11,
        dense_rank() OVER (ORDER BY grade) AS c12
    FROM enrollments
), subsets AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY mask) AS turn, mask,
        [i FOR i IN range(1, 13) IF mask >> (i - 1) & 1 = 1] AS positions
    FROM range(1, 1 << 12) AS t(mask) WHERE bit_count(mask) <= 3
), tested(turn, fixed, n_groups) AS (
    SELECT 0::BIGINT, 0, 0::BIGINT
    UNION ALL
    SELECT turn, bit_and(constant), count(*)
    FROM (
        SELECT turn, if(min(c1) = max(c1), 1, 0)
            + if(min(c2) = max(c2), 2, 0)
            + if(min(c3) = max(c3), 4, 0)
            + if(min(c4) = max(c4), 8, 0)
            + if(min(c5) = max(c5), 16, 0)
            + if(min(c6) = max(c6), 32, 0)
            + if(min(c7) = max(c7), 64, 0)
            + if(min(c8) = max(c8), 128, 0)
            + if(min(c9) = max(c9), 256, 0)
            + if(min(c10) = max(c10), 512, 0)
            + if(min(c11) = max(c11), 1024, 0)
            + if(min(c12) = max(c12), 2048, 0) AS constant
        FROM (SELECT subsets.* FROM tested JOIN subsets ON subsets.turn = tested.turn + 1),
            (SELECT *, [c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12] AS cells FROM coded)
        GROUP BY turn, cells[positions[1]], cells[positions[2]], cells[positions[3]])
    GROUP BY turn
), holding AS (
    SELECT mask, i, n_groups FROM tested JOIN subsets USING (turn), range(1, 13) AS t(i)
    WHERE (fixed - mask) >> (i - 1) & 1 = 1
)
SELECT array_to_string(list_select(header, positions), ',') AS determinant, header[i] AS dependent,
    n_groups
FROM headers, holding h JOIN subsets USING (mask) ANTI JOIN holding inside
    ON h.i = inside.i AND inside.mask | h.mask = h.mask AND inside.mask <> h.mask
