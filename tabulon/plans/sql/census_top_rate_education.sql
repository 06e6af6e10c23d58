, rates AS (
  SELECT education, education_num, CAST(count(*) AS BIGINT) AS rows, CAST(sum(income_label) AS BIGINT) AS positives
  FROM clean GROUP BY education, education_num)
SELECT education, education_num, rows, positives, CAST(round(CAST(CAST((100.0 * positives / rows) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS positive_pct
FROM rates ORDER BY positives * 1.0 / rows DESC, education_num, education LIMIT 1
