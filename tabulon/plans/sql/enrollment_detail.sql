SELECT e.student_no, s.name AS student_name, e.course_code, c.name AS course_name, c.credits, e.academic_year, e.semester, e.section_no,
       p.name AS professor_name, o.building, o.room_no, r.capacity AS room_capacity, e.status, e.score
FROM loaded_enrollments e JOIN loaded_students s USING (student_no)
JOIN loaded_course_offerings o ON o.course_code = e.course_code AND o.academic_year = e.academic_year AND o.semester = e.semester AND o.section_no = e.section_no
JOIN loaded_courses c ON c.course_code = e.course_code JOIN loaded_professors p ON p.professor_no = o.professor_no
LEFT JOIN loaded_classrooms r ON r.building = o.building AND r.room_no = o.room_no
