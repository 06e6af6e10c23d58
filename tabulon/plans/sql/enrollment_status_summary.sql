SELECT academic_year, semester, status, CAST(count(*) AS BIGINT) AS rows FROM loaded_enrollments GROUP BY academic_year, semester, status
