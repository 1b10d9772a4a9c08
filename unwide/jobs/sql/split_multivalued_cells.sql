-- Turn the catalog's three comma lists into arrays of trimmed items.
SELECT course,
    [regexp_replace(x, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
        FOR x IN string_split(professors, ',')] AS professors,
    [regexp_replace(x, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
        FOR x IN string_split(classrooms, ',')] AS classrooms,
    [regexp_replace(x, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
        FOR x IN string_split(textbooks, ',')] AS textbooks
FROM course_listings
