SELECT o.professor_no, p.name AS professor_name, o.course_code, c.name AS course_name, o.academic_year, o.semester, o.section_no FROM loaded_course_offerings o JOIN loaded_professors p USING (professor_no) JOIN loaded_courses c USING (course_code)
