SELECT p.professor_no, p.department_code, CAST(count(a.student_no) AS BIGINT) AS advisees FROM loaded_professors p LEFT JOIN loaded_advisors a USING (professor_no) GROUP BY p.professor_no, p.department_code
