SELECT 'departments' AS table_name, load_seq, rule, column_name FROM classified_departments WHERE outcome = 'rejected'
UNION ALL
SELECT 'classrooms' AS table_name, load_seq, rule, column_name FROM classified_classrooms WHERE outcome = 'rejected'
UNION ALL
SELECT 'professors' AS table_name, load_seq, rule, column_name FROM classified_professors WHERE outcome = 'rejected'
UNION ALL
SELECT 'students' AS table_name, load_seq, rule, column_name FROM classified_students WHERE outcome = 'rejected'
UNION ALL
SELECT 'courses' AS table_name, load_seq, rule, column_name FROM classified_courses WHERE outcome = 'rejected'
UNION ALL
SELECT 'advisors' AS table_name, load_seq, rule, column_name FROM classified_advisors WHERE outcome = 'rejected'
UNION ALL
SELECT 'course_offerings' AS table_name, load_seq, rule, column_name FROM classified_course_offerings WHERE outcome = 'rejected'
UNION ALL
SELECT 'enrollments' AS table_name, load_seq, rule, column_name FROM classified_enrollments WHERE outcome = 'rejected'
