, g AS (SELECT course_code, CASE WHEN score IS NULL THEN NULL WHEN score >= 95 THEN 'A+' WHEN score >= 90 THEN 'A0' WHEN score >= 85 THEN 'B+' WHEN score >= 80 THEN 'B0' WHEN score >= 75 THEN 'C+' WHEN score >= 70 THEN 'C0' WHEN score >= 65 THEN 'D+' WHEN score >= 60 THEN 'D0' ELSE 'F' END AS grade FROM loaded_enrollments WHERE score IS NOT NULL)
SELECT course_code, grade, CAST(count(*) AS BIGINT) AS rows, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY course_code) AS share FROM g GROUP BY course_code, grade
