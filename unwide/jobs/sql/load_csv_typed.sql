-- Load the good export lines as a typed table, quarantine the rest, and give each a verdict.
WITH lines AS (
    SELECT file_id, line_no, ',' || regexp_replace(line_text, '\r$', '') AS line
    FROM export_lines WHERE line_no <> 1
), records AS (
    SELECT file_id, line_no,
        regexp_full_match(line, '(,("([^"]|"")*"|[^",\r\n]*)){9}') AS well_formed,
        [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1)] AS f
    FROM lines
), dated AS (
    SELECT *, [if(regexp_full_match(x, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND x NOT LIKE '%/0000',
        try_strptime(x, '%m/%d/%Y')::DATE, NULL) FOR x IN f] AS dates
    FROM records
), verdicts AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]{1,18}'), false) THEN 'bad_id'
        WHEN f[7] IS NOT NULL AND dates[7] IS NULL THEN 'bad_date'
        WHEN f[8] IS NOT NULL AND dates[8] IS NULL THEN 'bad_date'
        ELSE 'ok' END AS status
    FROM dated
)
SELECT file_id, line_no, status, try_cast(f[1] AS BIGINT) AS student_id, f[2] AS first_name,
    f[3] AS last_name, f[4] AS course, f[5] AS professor, f[6] AS professor_email,
    dates[7] AS course_start, dates[8] AS course_end, f[9] AS classroom
FROM verdicts WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_id, line_no, status FROM verdicts WHERE status <> 'ok'
