-- The values of the course catalog under the types that fit each whole column. Empty text is null.
WITH cells AS (
    SELECT column_name, nullif(cell, '') AS v
    FROM course_listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), tested AS (
    SELECT column_name, v,
        regexp_full_match(v, '-?(0|[1-9][0-9]*)') AS whole,
        regexp_full_match(v, '-?(0|[1-9][0-9]*)(\.[0-9]+)?') AS number,
        try_strptime(v, ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS as_date,
        try_strptime(v, '%Y-%m-%d %H:%M:%S') AS as_time,
        regexp_full_match(v, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND year(as_date) > 0 AS is_date,
        regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND year(as_time) > 0 AS is_time
    FROM cells
), types AS (
    SELECT column_name, CASE count(v)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(v AS INT)) FILTER (whole) THEN 'int'
        WHEN count(try_cast(v AS BIGINT)) FILTER (whole) THEN 'bigint'
        WHEN count(*) FILTER (number) THEN 'double'
        WHEN count(*) FILTER (is_date) THEN 'date'
        WHEN count(*) FILTER (is_time) THEN 'timestamp'
        ELSE 'string' END AS inferred_type
    FROM tested GROUP BY column_name
)
SELECT column_name, inferred_type,
    if(inferred_type IN ('int', 'bigint'), try_cast(v AS BIGINT), NULL) AS int_value,
    if(inferred_type = 'double', try_cast(v AS DOUBLE), NULL) AS double_value,
    if(inferred_type = 'date', as_date, NULL) AS date_value,
    if(inferred_type = 'timestamp', as_time, NULL) AS timestamp_value,
    if(inferred_type = 'string', v, NULL) AS string_value,
    count(*) AS n_rows
FROM tested JOIN types USING (column_name)
GROUP BY ALL
