-- Track for each course whether every one of its professors has used every one of its rooms.
SELECT course, count(DISTINCT [professor]) AS n_professors,
    count(DISTINCT [classroom]) AS n_classrooms, count(DISTINCT [professor, classroom]) AS n_pairs,
    n_professors * n_classrooms - n_pairs AS missing_pairs, missing_pairs = 0 AS holds
FROM enrollments GROUP BY course
