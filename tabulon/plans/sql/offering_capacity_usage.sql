, active AS (SELECT course_code, academic_year, semester, section_no, count(*) AS n FROM loaded_enrollments WHERE status <> 'CANCELLED' GROUP BY course_code, academic_year, semester, section_no)
SELECT o.course_code, o.academic_year, o.semester, o.section_no, o.capacity, CAST(coalesce(a.n, 0) AS BIGINT) AS active,
       coalesce(a.n, 0) * 1.0 / o.capacity AS fill_ratio, coalesce(a.n, 0) > o.capacity AS over_capacity
FROM loaded_course_offerings o LEFT JOIN active a ON a.course_code = o.course_code AND a.academic_year = o.academic_year AND a.semester = o.semester AND a.section_no = o.section_no
