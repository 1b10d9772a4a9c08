-- Choose an SQL type for each column of the all-text course catalog.
WITH tested AS (
    SELECT column_name, v,
        regexp_full_match(v, '-?(0|[1-9][0-9]*)') AS whole,
        regexp_full_match(v, '-?(0|[1-9][0-9]*)(\.[0-9]+)?') AS number,
        regexp_full_match(v, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND year(try_strptime(v, ['%m/%d/%Y', '%Y-%m-%d'])) > 0 AS is_date,
        regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND year(try_strptime(v, '%Y-%m-%d %H:%M:%S')) > 0 AS is_time
    FROM course_listings UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), profiled AS (
    SELECT column_name, CASE count(v)
            WHEN 0 THEN 'VARCHAR(255)'
            WHEN count(try_cast(v AS INT)) FILTER (whole) THEN 'INT'
            WHEN count(try_cast(v AS BIGINT)) FILTER (whole) THEN 'BIGINT'
            WHEN count(*) FILTER (number) THEN 'FLOAT'
            WHEN count(*) FILTER (is_date) THEN 'DATE'
            WHEN count(*) FILTER (is_time) THEN 'DATETIME'
            WHEN count(*) FILTER (length(v) <= 255) THEN 'VARCHAR(255)'
            ELSE 'TEXT' END AS sql_type,
        coalesce(max(length(v)), 0) AS max_length,
        count(*) - count(v) AS n_nulls
    FROM tested GROUP BY column_name
)
SELECT * FROM profiled
