-- List who teaches which course in which room and building.
SELECT DISTINCT course, professor, classroom, building FROM enrollments
