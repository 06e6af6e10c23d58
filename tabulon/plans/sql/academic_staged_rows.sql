-- Staged academic tables with defaults applied, in DuckDB.
staged_departments AS (SELECT load_seq, batch_no, code, name, office_phone FROM departments),
staged_classrooms AS (SELECT load_seq, batch_no, building, room_no, capacity FROM classrooms),
staged_professors AS (SELECT load_seq, batch_no, professor_no, department_code, name, email, phone, hire_date FROM professors),
staged_students AS (SELECT load_seq, batch_no, student_no, department_code, name, email, phone, birth_date, year_level, coalesce(status, 'ENROLLED') AS status, admission_date, coalesce(created_at, CAST(date_add(DATE '2019-01-01', INTERVAL (batch_no - 1) MONTH) AS TIMESTAMPTZ)) AS created_at FROM students),
staged_courses AS (SELECT load_seq, batch_no, course_code, department_code, name, credits, description FROM courses),
staged_advisors AS (SELECT load_seq, batch_no, student_no, professor_no, coalesce(assigned_at, CAST(date_add(DATE '2019-01-01', INTERVAL (batch_no - 1) MONTH) AS DATE)) AS assigned_at FROM advisors),
staged_course_offerings AS (SELECT load_seq, batch_no, course_code, professor_no, building, room_no, academic_year, semester, coalesce(section_no, CAST(1 AS SMALLINT)) AS section_no, coalesce(capacity, CAST(30 AS SMALLINT)) AS capacity, schedule_info FROM course_offerings),
staged_enrollments AS (SELECT load_seq, batch_no, student_no, course_code, academic_year, semester, coalesce(section_no, CAST(1 AS SMALLINT)) AS section_no, coalesce(enrolled_at, CAST(date_add(DATE '2019-01-01', INTERVAL (batch_no - 1) MONTH) AS DATE)) AS enrolled_at, coalesce(status, 'ENROLLED') AS status, score FROM enrollments)
