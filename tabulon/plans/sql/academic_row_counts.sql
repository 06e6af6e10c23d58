SELECT * FROM (SELECT 'departments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM loaded_departments
UNION ALL
SELECT 'classrooms' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM loaded_classrooms
UNION ALL
SELECT 'professors' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM loaded_professors
UNION ALL
SELECT 'students' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM loaded_students
UNION ALL
SELECT 'courses' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM loaded_courses
UNION ALL
SELECT 'advisors' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM loaded_advisors
UNION ALL
SELECT 'course_offerings' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM loaded_course_offerings
UNION ALL
SELECT 'enrollments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM loaded_enrollments) ORDER BY table_name
