SELECT student_no, course_code, academic_year, semester, section_no, status, score, CAST(coalesce(score, 0.00) AS DECIMAL(5,2)) AS score_filled FROM loaded_enrollments
