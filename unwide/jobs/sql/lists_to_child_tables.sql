-- Store the catalog as a parent table and a child table per list, and return the children.
SELECT list_column, course,
    regexp_replace(piece, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS item,
    min(place)::INT AS first_position
FROM (UNPIVOT course_listings ON professors, classrooms, textbooks
    INTO NAME list_column VALUE cell),
    unnest(string_split(cell, ',')) WITH ORDINALITY AS t(piece, place)
GROUP BY ALL
