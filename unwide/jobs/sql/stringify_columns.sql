-- Turn all of enrollments into text, writing null as 'nan'.
SELECT coalesce(COLUMNS(*)::VARCHAR, 'nan') FROM enrollments
