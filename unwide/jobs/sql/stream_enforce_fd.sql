-- Refuse the upserts that give a professor another address than the first one stored.
WITH upserts AS (
    SELECT DISTINCT * FROM enrollment_changes WHERE op = 'upsert'
), fixed AS (
    SELECT professor, first(professor_email ORDER BY arrived_at, change_id) AS address
    FROM upserts WHERE professor_email IS NOT NULL GROUP BY professor
)
SELECT change_id, professor, professor_email,
    CASE WHEN professor IS NULL OR professor_email IS NULL THEN 'unchecked'
        WHEN professor_email = address THEN 'accepted' ELSE 'rejected' END AS verdict,
    if(verdict = 'rejected', address, NULL) AS expected_email
FROM upserts LEFT JOIN fixed USING (professor)
