-- Check the key of enrollments within each day's recordings.
SELECT recorded_on, sum(n)::BIGINT AS n_rows, count(*) AS n_keys,
    count(*) FILTER (n > 1) AS duplicate_keys,
    sum(if(student_id IS NULL OR course IS NULL, n, 0))::BIGINT AS null_key_rows
FROM (
    SELECT recorded_at::DATE AS recorded_on, student_id, course, count(*) AS n
    FROM enrollments WHERE recorded_at IS NOT NULL GROUP BY ALL)
GROUP BY recorded_on
