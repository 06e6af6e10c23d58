, all_rows AS (SELECT batch_no, outcome FROM classified_departments
UNION ALL
SELECT batch_no, outcome FROM classified_classrooms
UNION ALL
SELECT batch_no, outcome FROM classified_professors
UNION ALL
SELECT batch_no, outcome FROM classified_students
UNION ALL
SELECT batch_no, outcome FROM classified_courses
UNION ALL
SELECT batch_no, outcome FROM classified_advisors
UNION ALL
SELECT batch_no, outcome FROM classified_course_offerings
UNION ALL
SELECT batch_no, outcome FROM classified_enrollments)
SELECT batch_no, CAST(count(*) AS BIGINT) AS staged_rows, CAST(count(*) FILTER (WHERE outcome = 'rejected') AS BIGINT) AS rejected_rows, CASE WHEN count(*) FILTER (WHERE outcome = 'rejected') = 0 THEN 'commit' ELSE 'rollback' END AS verdict FROM all_rows GROUP BY batch_no
