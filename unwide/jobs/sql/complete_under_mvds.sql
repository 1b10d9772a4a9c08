-- Add the teaching rows implied if both courses and professors choose their rooms freely.
WITH RECURSIVE known AS (
    SELECT DISTINCT course, professor, classroom FROM enrollments
    WHERE course IS NOT NULL AND professor IS NOT NULL AND classroom IS NOT NULL
), staffing AS (
    SELECT DISTINCT course, professor FROM known
), links AS (
    SELECT DISTINCT a.professor AS source, b.professor AS target
    FROM staffing a JOIN staffing b USING (course)
), reachable(professor, other) AS (
    SELECT professor, professor FROM staffing
    UNION
    SELECT professor, target FROM reachable JOIN links ON other = source
), grouped AS (
    SELECT professor, min(other) AS smallest FROM reachable GROUP BY professor
), rooms AS (
    SELECT DISTINCT smallest, classroom FROM known JOIN grouped USING (professor)
)
SELECT course, professor, classroom, known.course IS NULL AS added
FROM staffing JOIN grouped USING (professor) JOIN rooms USING (smallest)
LEFT JOIN known USING (course, professor, classroom)
