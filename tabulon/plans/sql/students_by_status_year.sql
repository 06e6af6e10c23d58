SELECT student_no, name, department_code, year_level, status, admission_date FROM loaded_students WHERE status = 'ENROLLED'
