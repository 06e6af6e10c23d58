SELECT c.department_code, CAST(count(*) AS BIGINT) AS enrollments, CAST(count(*) FILTER (WHERE e.status = 'COMPLETED') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE e.status = 'COMPLETED' AND e.score IS NOT NULL) AS BIGINT) AS graded,
       avg(CAST(e.score AS DOUBLE)) FILTER (WHERE e.status = 'COMPLETED' AND e.score IS NOT NULL) AS avg_score,
       min(e.score) FILTER (WHERE e.status = 'COMPLETED' AND e.score IS NOT NULL) AS min_score,
       max(e.score) FILTER (WHERE e.status = 'COMPLETED' AND e.score IS NOT NULL) AS max_score
FROM loaded_enrollments e JOIN loaded_courses c USING (course_code) GROUP BY c.department_code
