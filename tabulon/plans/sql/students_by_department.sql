SELECT s.department_code, d.name AS department_name, s.student_no, s.name, s.year_level, s.status FROM loaded_students s JOIN loaded_departments d ON d.code = s.department_code ORDER BY s.department_code, s.student_no
