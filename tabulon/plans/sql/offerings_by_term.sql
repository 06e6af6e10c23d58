SELECT o.course_code, c.name AS course_name, c.credits, o.section_no, o.professor_no, o.capacity, o.schedule_info FROM loaded_course_offerings o JOIN loaded_courses c USING (course_code) WHERE o.academic_year = 2025 AND o.semester = 1
