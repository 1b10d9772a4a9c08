-- Export enrollments as headed CSV files and read them back, which must lose nothing.
SELECT * FROM enrollments
