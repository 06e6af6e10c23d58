SELECT 'departments' AS table_name, CAST(count(*) AS BIGINT) AS staged, CAST(count(*) FILTER (WHERE outcome = 'loaded') AS BIGINT) AS loaded, CAST(count(*) FILTER (WHERE outcome = 'skipped') AS BIGINT) AS skipped, CAST(count(*) FILTER (WHERE outcome = 'rejected') AS BIGINT) AS rejected FROM classified_departments
UNION ALL
SELECT 'classrooms' AS table_name, CAST(count(*) AS BIGINT) AS staged, CAST(count(*) FILTER (WHERE outcome = 'loaded') AS BIGINT) AS loaded, CAST(count(*) FILTER (WHERE outcome = 'skipped') AS BIGINT) AS skipped, CAST(count(*) FILTER (WHERE outcome = 'rejected') AS BIGINT) AS rejected FROM classified_classrooms
UNION ALL
SELECT 'professors' AS table_name, CAST(count(*) AS BIGINT) AS staged, CAST(count(*) FILTER (WHERE outcome = 'loaded') AS BIGINT) AS loaded, CAST(count(*) FILTER (WHERE outcome = 'skipped') AS BIGINT) AS skipped, CAST(count(*) FILTER (WHERE outcome = 'rejected') AS BIGINT) AS rejected FROM classified_professors
UNION ALL
SELECT 'students' AS table_name, CAST(count(*) AS BIGINT) AS staged, CAST(count(*) FILTER (WHERE outcome = 'loaded') AS BIGINT) AS loaded, CAST(count(*) FILTER (WHERE outcome = 'skipped') AS BIGINT) AS skipped, CAST(count(*) FILTER (WHERE outcome = 'rejected') AS BIGINT) AS rejected FROM classified_students
UNION ALL
SELECT 'courses' AS table_name, CAST(count(*) AS BIGINT) AS staged, CAST(count(*) FILTER (WHERE outcome = 'loaded') AS BIGINT) AS loaded, CAST(count(*) FILTER (WHERE outcome = 'skipped') AS BIGINT) AS skipped, CAST(count(*) FILTER (WHERE outcome = 'rejected') AS BIGINT) AS rejected FROM classified_courses
UNION ALL
SELECT 'advisors' AS table_name, CAST(count(*) AS BIGINT) AS staged, CAST(count(*) FILTER (WHERE outcome = 'loaded') AS BIGINT) AS loaded, CAST(count(*) FILTER (WHERE outcome = 'skipped') AS BIGINT) AS skipped, CAST(count(*) FILTER (WHERE outcome = 'rejected') AS BIGINT) AS rejected FROM classified_advisors
UNION ALL
SELECT 'course_offerings' AS table_name, CAST(count(*) AS BIGINT) AS staged, CAST(count(*) FILTER (WHERE outcome = 'loaded') AS BIGINT) AS loaded, CAST(count(*) FILTER (WHERE outcome = 'skipped') AS BIGINT) AS skipped, CAST(count(*) FILTER (WHERE outcome = 'rejected') AS BIGINT) AS rejected FROM classified_course_offerings
UNION ALL
SELECT 'enrollments' AS table_name, CAST(count(*) AS BIGINT) AS staged, CAST(count(*) FILTER (WHERE outcome = 'loaded') AS BIGINT) AS loaded, CAST(count(*) FILTER (WHERE outcome = 'skipped') AS BIGINT) AS skipped, CAST(count(*) FILTER (WHERE outcome = 'rejected') AS BIGINT) AS rejected FROM classified_enrollments
