SELECT 'departments' AS table_name, load_seq, 'code' AS column_name, CAST(length(code) AS INTEGER) AS length, 10 AS max_length FROM departments WHERE length(code) > 10
UNION ALL
SELECT 'departments' AS table_name, load_seq, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length, 100 AS max_length FROM departments WHERE length(name) > 100
UNION ALL
SELECT 'departments' AS table_name, load_seq, 'office_phone' AS column_name, CAST(length(office_phone) AS INTEGER) AS length, 20 AS max_length FROM departments WHERE length(office_phone) > 20
UNION ALL
SELECT 'classrooms' AS table_name, load_seq, 'building' AS column_name, CAST(length(building) AS INTEGER) AS length, 100 AS max_length FROM classrooms WHERE length(building) > 100
UNION ALL
SELECT 'classrooms' AS table_name, load_seq, 'room_no' AS column_name, CAST(length(room_no) AS INTEGER) AS length, 20 AS max_length FROM classrooms WHERE length(room_no) > 20
UNION ALL
SELECT 'professors' AS table_name, load_seq, 'professor_no' AS column_name, CAST(length(professor_no) AS INTEGER) AS length, 20 AS max_length FROM professors WHERE length(professor_no) > 20
UNION ALL
SELECT 'professors' AS table_name, load_seq, 'department_code' AS column_name, CAST(length(department_code) AS INTEGER) AS length, 10 AS max_length FROM professors WHERE length(department_code) > 10
UNION ALL
SELECT 'professors' AS table_name, load_seq, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length, 100 AS max_length FROM professors WHERE length(name) > 100
UNION ALL
SELECT 'professors' AS table_name, load_seq, 'email' AS column_name, CAST(length(email) AS INTEGER) AS length, 200 AS max_length FROM professors WHERE length(email) > 200
UNION ALL
SELECT 'professors' AS table_name, load_seq, 'phone' AS column_name, CAST(length(phone) AS INTEGER) AS length, 20 AS max_length FROM professors WHERE length(phone) > 20
UNION ALL
SELECT 'students' AS table_name, load_seq, 'student_no' AS column_name, CAST(length(student_no) AS INTEGER) AS length, 20 AS max_length FROM students WHERE length(student_no) > 20
UNION ALL
SELECT 'students' AS table_name, load_seq, 'department_code' AS column_name, CAST(length(department_code) AS INTEGER) AS length, 10 AS max_length FROM students WHERE length(department_code) > 10
UNION ALL
SELECT 'students' AS table_name, load_seq, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length, 100 AS max_length FROM students WHERE length(name) > 100
UNION ALL
SELECT 'students' AS table_name, load_seq, 'email' AS column_name, CAST(length(email) AS INTEGER) AS length, 200 AS max_length FROM students WHERE length(email) > 200
UNION ALL
SELECT 'students' AS table_name, load_seq, 'phone' AS column_name, CAST(length(phone) AS INTEGER) AS length, 20 AS max_length FROM students WHERE length(phone) > 20
UNION ALL
SELECT 'students' AS table_name, load_seq, 'status' AS column_name, CAST(length(status) AS INTEGER) AS length, 20 AS max_length FROM students WHERE length(status) > 20
UNION ALL
SELECT 'courses' AS table_name, load_seq, 'course_code' AS column_name, CAST(length(course_code) AS INTEGER) AS length, 20 AS max_length FROM courses WHERE length(course_code) > 20
UNION ALL
SELECT 'courses' AS table_name, load_seq, 'department_code' AS column_name, CAST(length(department_code) AS INTEGER) AS length, 10 AS max_length FROM courses WHERE length(department_code) > 10
UNION ALL
SELECT 'courses' AS table_name, load_seq, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length, 100 AS max_length FROM courses WHERE length(name) > 100
UNION ALL
SELECT 'courses' AS table_name, load_seq, 'description' AS column_name, CAST(length(description) AS INTEGER) AS length, 500 AS max_length FROM courses WHERE length(description) > 500
UNION ALL
SELECT 'advisors' AS table_name, load_seq, 'student_no' AS column_name, CAST(length(student_no) AS INTEGER) AS length, 20 AS max_length FROM advisors WHERE length(student_no) > 20
UNION ALL
SELECT 'advisors' AS table_name, load_seq, 'professor_no' AS column_name, CAST(length(professor_no) AS INTEGER) AS length, 20 AS max_length FROM advisors WHERE length(professor_no) > 20
UNION ALL
SELECT 'course_offerings' AS table_name, load_seq, 'course_code' AS column_name, CAST(length(course_code) AS INTEGER) AS length, 20 AS max_length FROM course_offerings WHERE length(course_code) > 20
UNION ALL
SELECT 'course_offerings' AS table_name, load_seq, 'professor_no' AS column_name, CAST(length(professor_no) AS INTEGER) AS length, 20 AS max_length FROM course_offerings WHERE length(professor_no) > 20
UNION ALL
SELECT 'course_offerings' AS table_name, load_seq, 'building' AS column_name, CAST(length(building) AS INTEGER) AS length, 100 AS max_length FROM course_offerings WHERE length(building) > 100
UNION ALL
SELECT 'course_offerings' AS table_name, load_seq, 'room_no' AS column_name, CAST(length(room_no) AS INTEGER) AS length, 20 AS max_length FROM course_offerings WHERE length(room_no) > 20
UNION ALL
SELECT 'course_offerings' AS table_name, load_seq, 'schedule_info' AS column_name, CAST(length(schedule_info) AS INTEGER) AS length, 100 AS max_length FROM course_offerings WHERE length(schedule_info) > 100
UNION ALL
SELECT 'enrollments' AS table_name, load_seq, 'student_no' AS column_name, CAST(length(student_no) AS INTEGER) AS length, 20 AS max_length FROM enrollments WHERE length(student_no) > 20
UNION ALL
SELECT 'enrollments' AS table_name, load_seq, 'course_code' AS column_name, CAST(length(course_code) AS INTEGER) AS length, 20 AS max_length FROM enrollments WHERE length(course_code) > 20
UNION ALL
SELECT 'enrollments' AS table_name, load_seq, 'status' AS column_name, CAST(length(status) AS INTEGER) AS length, 20 AS max_length FROM enrollments WHERE length(status) > 20
