-- Group the spellings of a professor's name that share addresses, across three tables.
WITH RECURSIVE pairs AS (
    SELECT * FROM (
        SELECT professor, professor_email FROM enrollments
        UNION SELECT professor, professor_email FROM enrollment_changes
        UNION SELECT professor, professor_email FROM faculty)
    WHERE professor IS NOT NULL
), links AS (
    SELECT DISTINCT a.professor AS source, b.professor AS target
    FROM pairs a JOIN pairs b USING (professor_email)
), reachable(professor, other) AS (
    SELECT professor, professor FROM pairs
    UNION
    SELECT professor, target FROM reachable JOIN links ON other = source
), grouped AS (
    SELECT professor, min(other) AS smallest FROM reachable GROUP BY professor
), entities AS (
    SELECT smallest, count(DISTINCT professor) AS n_names,
        count(DISTINCT professor_email) AS n_emails
    FROM pairs JOIN grouped USING (professor) GROUP BY smallest
)
SELECT professor, smallest AS canonical_professor, n_names, n_emails
FROM grouped JOIN entities USING (smallest)
