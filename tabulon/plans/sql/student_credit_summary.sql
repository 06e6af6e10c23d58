, done AS (SELECT e.student_no, e.score, c.credits FROM loaded_enrollments e JOIN loaded_courses c USING (course_code) WHERE e.status = 'COMPLETED')
SELECT s.student_no, CAST(count(d.student_no) AS BIGINT) AS completed,
       CAST(coalesce(sum(d.credits) FILTER (WHERE d.score >= 60), 0) AS BIGINT) AS earned_credits,
       sum(d.credits * CAST(d.score AS DOUBLE)) FILTER (WHERE d.score IS NOT NULL) / sum(d.credits) FILTER (WHERE d.score IS NOT NULL) AS weighted_score
FROM loaded_students s LEFT JOIN done d USING (student_no) GROUP BY s.student_no
