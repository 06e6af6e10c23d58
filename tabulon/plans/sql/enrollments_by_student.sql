SELECT e.student_no, s.name AS student_name, e.course_code, e.academic_year, e.semester, e.section_no, e.status, e.score FROM loaded_enrollments e JOIN loaded_students s USING (student_no)
