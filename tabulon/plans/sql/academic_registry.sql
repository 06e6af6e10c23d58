-- The registry load over the staged tables, in DuckDB: one classified and one loaded set per table.
marked_departments AS (
  SELECT s.*, CASE WHEN code IS NULL THEN 'code' WHEN name IS NULL THEN 'name' END AS nn_col, CASE WHEN length(code) > 10 THEN 'code' WHEN length(name) > 100 THEN 'name' WHEN length(office_phone) > 20 THEN 'office_phone' END AS len_col, CAST(NULL AS VARCHAR) AS chk_col, CAST(NULL AS VARCHAR) AS ref_col
  FROM staged_departments s
),
ruled_departments AS (
  SELECT *, CASE WHEN nn_col IS NOT NULL THEN 'not_null' WHEN len_col IS NOT NULL THEN 'length'
                 WHEN chk_col IS NOT NULL THEN 'check' WHEN ref_col IS NOT NULL THEN 'reference' END AS rule0,
         coalesce(nn_col, len_col, chk_col, ref_col) AS col0
  FROM marked_departments
),
kept_departments AS (
  SELECT *, rule0 IS NULL AND load_seq = min(load_seq) FILTER (WHERE rule0 IS NULL) OVER (PARTITION BY code) AS kept
  FROM ruled_departments
),
classified_departments AS (
  SELECT *, CASE WHEN rule0 IS NOT NULL THEN 'rejected' WHEN NOT kept THEN 'skipped' WHEN kept AND name IS NOT NULL AND load_seq > min(load_seq) FILTER (WHERE kept) OVER (PARTITION BY name) THEN 'rejected' ELSE 'loaded' END AS outcome,
         CASE WHEN rule0 IS NOT NULL THEN rule0 WHEN kept AND (kept AND name IS NOT NULL AND load_seq > min(load_seq) FILTER (WHERE kept) OVER (PARTITION BY name)) THEN 'unique' END AS rule,
         CASE WHEN rule0 IS NOT NULL THEN col0 WHEN kept AND (kept AND name IS NOT NULL AND load_seq > min(load_seq) FILTER (WHERE kept) OVER (PARTITION BY name)) THEN 'name' END AS column_name
  FROM kept_departments
),
loaded_departments AS (SELECT * FROM classified_departments WHERE outcome = 'loaded'),
marked_classrooms AS (
  SELECT s.*, CASE WHEN building IS NULL THEN 'building' WHEN room_no IS NULL THEN 'room_no' WHEN capacity IS NULL THEN 'capacity' END AS nn_col, CASE WHEN length(building) > 100 THEN 'building' WHEN length(room_no) > 20 THEN 'room_no' END AS len_col, CASE WHEN NOT coalesce(capacity > 0, true) THEN 'capacity' END AS chk_col, CAST(NULL AS VARCHAR) AS ref_col
  FROM staged_classrooms s
),
ruled_classrooms AS (
  SELECT *, CASE WHEN nn_col IS NOT NULL THEN 'not_null' WHEN len_col IS NOT NULL THEN 'length'
                 WHEN chk_col IS NOT NULL THEN 'check' WHEN ref_col IS NOT NULL THEN 'reference' END AS rule0,
         coalesce(nn_col, len_col, chk_col, ref_col) AS col0
  FROM marked_classrooms
),
kept_classrooms AS (
  SELECT *, rule0 IS NULL AND load_seq = min(load_seq) FILTER (WHERE rule0 IS NULL) OVER (PARTITION BY building, room_no) AS kept
  FROM ruled_classrooms
),
classified_classrooms AS (
  SELECT *, CASE WHEN rule0 IS NOT NULL THEN 'rejected' WHEN NOT kept THEN 'skipped' WHEN false THEN 'rejected' ELSE 'loaded' END AS outcome,
         CASE WHEN rule0 IS NOT NULL THEN rule0 WHEN kept AND (false) THEN 'unique' END AS rule,
         CASE WHEN rule0 IS NOT NULL THEN col0 WHEN kept AND (false) THEN NULL END AS column_name
  FROM kept_classrooms
),
loaded_classrooms AS (SELECT * FROM classified_classrooms WHERE outcome = 'loaded'),
marked_professors AS (
  SELECT s.*, CASE WHEN professor_no IS NULL THEN 'professor_no' WHEN department_code IS NULL THEN 'department_code' WHEN name IS NULL THEN 'name' WHEN email IS NULL THEN 'email' WHEN hire_date IS NULL THEN 'hire_date' END AS nn_col, CASE WHEN length(professor_no) > 20 THEN 'professor_no' WHEN length(department_code) > 10 THEN 'department_code' WHEN length(name) > 100 THEN 'name' WHEN length(email) > 200 THEN 'email' WHEN length(phone) > 20 THEN 'phone' END AS len_col, CAST(NULL AS VARCHAR) AS chk_col, CASE WHEN s.department_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_departments p WHERE p.code = s.department_code AND p.batch_no <= s.batch_no) THEN 'department_code' END AS ref_col
  FROM staged_professors s
),
ruled_professors AS (
  SELECT *, CASE WHEN nn_col IS NOT NULL THEN 'not_null' WHEN len_col IS NOT NULL THEN 'length'
                 WHEN chk_col IS NOT NULL THEN 'check' WHEN ref_col IS NOT NULL THEN 'reference' END AS rule0,
         coalesce(nn_col, len_col, chk_col, ref_col) AS col0
  FROM marked_professors
),
kept_professors AS (
  SELECT *, rule0 IS NULL AND load_seq = min(load_seq) FILTER (WHERE rule0 IS NULL) OVER (PARTITION BY professor_no) AS kept
  FROM ruled_professors
),
classified_professors AS (
  SELECT *, CASE WHEN rule0 IS NOT NULL THEN 'rejected' WHEN NOT kept THEN 'skipped' WHEN kept AND email IS NOT NULL AND load_seq > min(load_seq) FILTER (WHERE kept) OVER (PARTITION BY email) THEN 'rejected' ELSE 'loaded' END AS outcome,
         CASE WHEN rule0 IS NOT NULL THEN rule0 WHEN kept AND (kept AND email IS NOT NULL AND load_seq > min(load_seq) FILTER (WHERE kept) OVER (PARTITION BY email)) THEN 'unique' END AS rule,
         CASE WHEN rule0 IS NOT NULL THEN col0 WHEN kept AND (kept AND email IS NOT NULL AND load_seq > min(load_seq) FILTER (WHERE kept) OVER (PARTITION BY email)) THEN 'email' END AS column_name
  FROM kept_professors
),
loaded_professors AS (SELECT * FROM classified_professors WHERE outcome = 'loaded'),
marked_students AS (
  SELECT s.*, CASE WHEN student_no IS NULL THEN 'student_no' WHEN department_code IS NULL THEN 'department_code' WHEN name IS NULL THEN 'name' WHEN email IS NULL THEN 'email' WHEN year_level IS NULL THEN 'year_level' WHEN status IS NULL THEN 'status' WHEN admission_date IS NULL THEN 'admission_date' WHEN created_at IS NULL THEN 'created_at' END AS nn_col, CASE WHEN length(student_no) > 20 THEN 'student_no' WHEN length(department_code) > 10 THEN 'department_code' WHEN length(name) > 100 THEN 'name' WHEN length(email) > 200 THEN 'email' WHEN length(phone) > 20 THEN 'phone' WHEN length(status) > 20 THEN 'status' END AS len_col, CASE WHEN NOT coalesce(year_level BETWEEN 1 AND 4, true) THEN 'year_level' WHEN NOT coalesce(status IN ('ENROLLED','LEAVE','GRADUATED'), true) THEN 'status' END AS chk_col, CASE WHEN s.department_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_departments p WHERE p.code = s.department_code AND p.batch_no <= s.batch_no) THEN 'department_code' END AS ref_col
  FROM staged_students s
),
ruled_students AS (
  SELECT *, CASE WHEN nn_col IS NOT NULL THEN 'not_null' WHEN len_col IS NOT NULL THEN 'length'
                 WHEN chk_col IS NOT NULL THEN 'check' WHEN ref_col IS NOT NULL THEN 'reference' END AS rule0,
         coalesce(nn_col, len_col, chk_col, ref_col) AS col0
  FROM marked_students
),
kept_students AS (
  SELECT *, rule0 IS NULL AND load_seq = min(load_seq) FILTER (WHERE rule0 IS NULL) OVER (PARTITION BY student_no) AS kept
  FROM ruled_students
),
classified_students AS (
  SELECT *, CASE WHEN rule0 IS NOT NULL THEN 'rejected' WHEN NOT kept THEN 'skipped' WHEN kept AND email IS NOT NULL AND load_seq > min(load_seq) FILTER (WHERE kept) OVER (PARTITION BY email) THEN 'rejected' ELSE 'loaded' END AS outcome,
         CASE WHEN rule0 IS NOT NULL THEN rule0 WHEN kept AND (kept AND email IS NOT NULL AND load_seq > min(load_seq) FILTER (WHERE kept) OVER (PARTITION BY email)) THEN 'unique' END AS rule,
         CASE WHEN rule0 IS NOT NULL THEN col0 WHEN kept AND (kept AND email IS NOT NULL AND load_seq > min(load_seq) FILTER (WHERE kept) OVER (PARTITION BY email)) THEN 'email' END AS column_name
  FROM kept_students
),
loaded_students AS (SELECT * FROM classified_students WHERE outcome = 'loaded'),
marked_courses AS (
  SELECT s.*, CASE WHEN course_code IS NULL THEN 'course_code' WHEN department_code IS NULL THEN 'department_code' WHEN name IS NULL THEN 'name' WHEN credits IS NULL THEN 'credits' END AS nn_col, CASE WHEN length(course_code) > 20 THEN 'course_code' WHEN length(department_code) > 10 THEN 'department_code' WHEN length(name) > 100 THEN 'name' WHEN length(description) > 500 THEN 'description' END AS len_col, CASE WHEN NOT coalesce(credits BETWEEN 1 AND 6, true) THEN 'credits' END AS chk_col, CASE WHEN s.department_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_departments p WHERE p.code = s.department_code AND p.batch_no <= s.batch_no) THEN 'department_code' END AS ref_col
  FROM staged_courses s
),
ruled_courses AS (
  SELECT *, CASE WHEN nn_col IS NOT NULL THEN 'not_null' WHEN len_col IS NOT NULL THEN 'length'
                 WHEN chk_col IS NOT NULL THEN 'check' WHEN ref_col IS NOT NULL THEN 'reference' END AS rule0,
         coalesce(nn_col, len_col, chk_col, ref_col) AS col0
  FROM marked_courses
),
kept_courses AS (
  SELECT *, rule0 IS NULL AND load_seq = min(load_seq) FILTER (WHERE rule0 IS NULL) OVER (PARTITION BY course_code) AS kept
  FROM ruled_courses
),
classified_courses AS (
  SELECT *, CASE WHEN rule0 IS NOT NULL THEN 'rejected' WHEN NOT kept THEN 'skipped' WHEN false THEN 'rejected' ELSE 'loaded' END AS outcome,
         CASE WHEN rule0 IS NOT NULL THEN rule0 WHEN kept AND (false) THEN 'unique' END AS rule,
         CASE WHEN rule0 IS NOT NULL THEN col0 WHEN kept AND (false) THEN NULL END AS column_name
  FROM kept_courses
),
loaded_courses AS (SELECT * FROM classified_courses WHERE outcome = 'loaded'),
marked_advisors AS (
  SELECT s.*, CASE WHEN student_no IS NULL THEN 'student_no' WHEN professor_no IS NULL THEN 'professor_no' WHEN assigned_at IS NULL THEN 'assigned_at' END AS nn_col, CASE WHEN length(student_no) > 20 THEN 'student_no' WHEN length(professor_no) > 20 THEN 'professor_no' END AS len_col, CAST(NULL AS VARCHAR) AS chk_col, CASE WHEN s.student_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_students p WHERE p.student_no = s.student_no AND p.batch_no <= s.batch_no) THEN 'student_no' WHEN s.professor_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_professors p WHERE p.professor_no = s.professor_no AND p.batch_no <= s.batch_no) THEN 'professor_no' END AS ref_col
  FROM staged_advisors s
),
ruled_advisors AS (
  SELECT *, CASE WHEN nn_col IS NOT NULL THEN 'not_null' WHEN len_col IS NOT NULL THEN 'length'
                 WHEN chk_col IS NOT NULL THEN 'check' WHEN ref_col IS NOT NULL THEN 'reference' END AS rule0,
         coalesce(nn_col, len_col, chk_col, ref_col) AS col0
  FROM marked_advisors
),
kept_advisors AS (
  SELECT *, rule0 IS NULL AND load_seq = min(load_seq) FILTER (WHERE rule0 IS NULL) OVER (PARTITION BY student_no) AS kept
  FROM ruled_advisors
),
classified_advisors AS (
  SELECT *, CASE WHEN rule0 IS NOT NULL THEN 'rejected' WHEN NOT kept THEN 'skipped' WHEN false THEN 'rejected' ELSE 'loaded' END AS outcome,
         CASE WHEN rule0 IS NOT NULL THEN rule0 WHEN kept AND (false) THEN 'unique' END AS rule,
         CASE WHEN rule0 IS NOT NULL THEN col0 WHEN kept AND (false) THEN NULL END AS column_name
  FROM kept_advisors
),
loaded_advisors AS (SELECT * FROM classified_advisors WHERE outcome = 'loaded'),
marked_course_offerings AS (
  SELECT s.*, CASE WHEN course_code IS NULL THEN 'course_code' WHEN professor_no IS NULL THEN 'professor_no' WHEN academic_year IS NULL THEN 'academic_year' WHEN semester IS NULL THEN 'semester' WHEN section_no IS NULL THEN 'section_no' WHEN capacity IS NULL THEN 'capacity' END AS nn_col, CASE WHEN length(course_code) > 20 THEN 'course_code' WHEN length(professor_no) > 20 THEN 'professor_no' WHEN length(building) > 100 THEN 'building' WHEN length(room_no) > 20 THEN 'room_no' WHEN length(schedule_info) > 100 THEN 'schedule_info' END AS len_col, CASE WHEN NOT coalesce(academic_year >= 2000, true) THEN 'academic_year' WHEN NOT coalesce(semester IN (1, 2), true) THEN 'semester' WHEN NOT coalesce(section_no > 0, true) THEN 'section_no' WHEN NOT coalesce(capacity > 0, true) THEN 'capacity' END AS chk_col, CASE WHEN s.course_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_courses p WHERE p.course_code = s.course_code AND p.batch_no <= s.batch_no) THEN 'course_code' WHEN s.professor_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_professors p WHERE p.professor_no = s.professor_no AND p.batch_no <= s.batch_no) THEN 'professor_no' WHEN s.building IS NOT NULL AND s.room_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_classrooms p WHERE p.building = s.building AND p.room_no = s.room_no AND p.batch_no <= s.batch_no) THEN 'building' END AS ref_col
  FROM staged_course_offerings s
),
ruled_course_offerings AS (
  SELECT *, CASE WHEN nn_col IS NOT NULL THEN 'not_null' WHEN len_col IS NOT NULL THEN 'length'
                 WHEN chk_col IS NOT NULL THEN 'check' WHEN ref_col IS NOT NULL THEN 'reference' END AS rule0,
         coalesce(nn_col, len_col, chk_col, ref_col) AS col0
  FROM marked_course_offerings
),
kept_course_offerings AS (
  SELECT *, rule0 IS NULL AND load_seq = min(load_seq) FILTER (WHERE rule0 IS NULL) OVER (PARTITION BY course_code, academic_year, semester, section_no) AS kept
  FROM ruled_course_offerings
),
classified_course_offerings AS (
  SELECT *, CASE WHEN rule0 IS NOT NULL THEN 'rejected' WHEN NOT kept THEN 'skipped' WHEN false THEN 'rejected' ELSE 'loaded' END AS outcome,
         CASE WHEN rule0 IS NOT NULL THEN rule0 WHEN kept AND (false) THEN 'unique' END AS rule,
         CASE WHEN rule0 IS NOT NULL THEN col0 WHEN kept AND (false) THEN NULL END AS column_name
  FROM kept_course_offerings
),
loaded_course_offerings AS (SELECT * FROM classified_course_offerings WHERE outcome = 'loaded'),
marked_enrollments AS (
  SELECT s.*, CASE WHEN student_no IS NULL THEN 'student_no' WHEN course_code IS NULL THEN 'course_code' WHEN academic_year IS NULL THEN 'academic_year' WHEN semester IS NULL THEN 'semester' WHEN section_no IS NULL THEN 'section_no' WHEN enrolled_at IS NULL THEN 'enrolled_at' WHEN status IS NULL THEN 'status' END AS nn_col, CASE WHEN length(student_no) > 20 THEN 'student_no' WHEN length(course_code) > 20 THEN 'course_code' WHEN length(status) > 20 THEN 'status' END AS len_col, CASE WHEN NOT coalesce(status IN ('ENROLLED','CANCELLED','COMPLETED'), true) THEN 'status' WHEN NOT coalesce(score BETWEEN 0 AND 100, true) THEN 'score' END AS chk_col, CASE WHEN s.student_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_students p WHERE p.student_no = s.student_no AND p.batch_no <= s.batch_no) THEN 'student_no' WHEN s.course_code IS NOT NULL AND s.academic_year IS NOT NULL AND s.semester IS NOT NULL AND s.section_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_course_offerings p WHERE p.course_code = s.course_code AND p.academic_year = s.academic_year AND p.semester = s.semester AND p.section_no = s.section_no AND p.batch_no <= s.batch_no) THEN 'course_code' END AS ref_col
  FROM staged_enrollments s
),
ruled_enrollments AS (
  SELECT *, CASE WHEN nn_col IS NOT NULL THEN 'not_null' WHEN len_col IS NOT NULL THEN 'length'
                 WHEN chk_col IS NOT NULL THEN 'check' WHEN ref_col IS NOT NULL THEN 'reference' END AS rule0,
         coalesce(nn_col, len_col, chk_col, ref_col) AS col0
  FROM marked_enrollments
),
kept_enrollments AS (
  SELECT *, rule0 IS NULL AND load_seq = min(load_seq) FILTER (WHERE rule0 IS NULL) OVER (PARTITION BY student_no, course_code, academic_year, semester, section_no) AS kept
  FROM ruled_enrollments
),
classified_enrollments AS (
  SELECT *, CASE WHEN rule0 IS NOT NULL THEN 'rejected' WHEN NOT kept THEN 'skipped' WHEN false THEN 'rejected' ELSE 'loaded' END AS outcome,
         CASE WHEN rule0 IS NOT NULL THEN rule0 WHEN kept AND (false) THEN 'unique' END AS rule,
         CASE WHEN rule0 IS NOT NULL THEN col0 WHEN kept AND (false) THEN NULL END AS column_name
  FROM kept_enrollments
),
loaded_enrollments AS (SELECT * FROM classified_enrollments WHERE outcome = 'loaded')
