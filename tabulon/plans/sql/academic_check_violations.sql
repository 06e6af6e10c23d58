SELECT 'students' AS table_name, load_seq, 'year_level' AS column_name FROM staged_students WHERE NOT coalesce(year_level BETWEEN 1 AND 4, true)
UNION ALL
SELECT 'students' AS table_name, load_seq, 'status' AS column_name FROM staged_students WHERE NOT coalesce(status IN ('ENROLLED','LEAVE','GRADUATED'), true)
UNION ALL
SELECT 'courses' AS table_name, load_seq, 'credits' AS column_name FROM staged_courses WHERE NOT coalesce(credits BETWEEN 1 AND 6, true)
UNION ALL
SELECT 'classrooms' AS table_name, load_seq, 'capacity' AS column_name FROM staged_classrooms WHERE NOT coalesce(capacity > 0, true)
UNION ALL
SELECT 'course_offerings' AS table_name, load_seq, 'academic_year' AS column_name FROM staged_course_offerings WHERE NOT coalesce(academic_year >= 2000, true)
UNION ALL
SELECT 'course_offerings' AS table_name, load_seq, 'semester' AS column_name FROM staged_course_offerings WHERE NOT coalesce(semester IN (1, 2), true)
UNION ALL
SELECT 'course_offerings' AS table_name, load_seq, 'section_no' AS column_name FROM staged_course_offerings WHERE NOT coalesce(section_no > 0, true)
UNION ALL
SELECT 'course_offerings' AS table_name, load_seq, 'capacity' AS column_name FROM staged_course_offerings WHERE NOT coalesce(capacity > 0, true)
UNION ALL
SELECT 'enrollments' AS table_name, load_seq, 'status' AS column_name FROM staged_enrollments WHERE NOT coalesce(status IN ('ENROLLED','CANCELLED','COMPLETED'), true)
UNION ALL
SELECT 'enrollments' AS table_name, load_seq, 'score' AS column_name FROM staged_enrollments WHERE NOT coalesce(score BETWEEN 0 AND 100, true)
