-- Expand each student profile to one row per combination of club, guardian and exam.
SELECT student_id, address.street, address.city, address.postal_code, club,
    guardian.surname, guardian.kinship, score.key AS exam, score.value AS mark
FROM student_profiles,
    unnest(if(len(clubs) > 0, clubs, [NULL])) AS c(club),
    unnest(if(len(guardians) > 0, guardians, [NULL])) AS g(guardian),
    unnest(if(cardinality(scores) > 0, map_entries(scores), [NULL])) AS s(score)
