-- Fill the professors and addresses that the change feed leaves out, where they are forced.
WITH RECURSIVE passes AS (
    SELECT DISTINCT 0 AS pass, change_id, course, professor, professor_email,
        list_count([professor, professor_email]) AS known_at_first, known_at_first AS known
    FROM enrollment_changes WHERE op = 'upsert'
    UNION ALL (
    WITH first_rule AS (
        SELECT * REPLACE (coalesce(professor_email, if(professor IS NOT NULL
                AND min(professor_email) OVER w = max(professor_email) OVER w,
            min(professor_email) OVER w, NULL)) AS professor_email)
        FROM passes WINDOW w AS (PARTITION BY professor)
    ), second_rule AS (
        SELECT * REPLACE (coalesce(professor, if(professor_email IS NOT NULL
                AND min(professor) OVER w = max(professor) OVER w,
            min(professor) OVER w, NULL)) AS professor)
        FROM first_rule WINDOW w AS (PARTITION BY professor_email)
    ), third_rule AS (
        SELECT * REPLACE (coalesce(professor, if(course IS NOT NULL
                AND min(professor) OVER w = max(professor) OVER w,
            min(professor) OVER w, NULL)) AS professor)
        FROM second_rule WINDOW w AS (PARTITION BY course)
    )
    SELECT pass + 1, change_id, course, professor, professor_email, known_at_first,
        list_count([professor, professor_email]) AS known_now
    FROM third_rule QUALIFY bool_or(known_now > known) OVER ())
)
SELECT change_id, course, professor, professor_email, (known - known_at_first)::INT AS n_filled
FROM passes QUALIFY pass = max(pass) OVER ()
