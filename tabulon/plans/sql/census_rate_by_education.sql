SELECT education, education_num, CAST(count(*) AS BIGINT) AS rows, CAST(sum(income_label) AS BIGINT) AS positives,
       CAST(round(CAST(CAST((100.0 * sum(income_label) / count(*)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS positive_pct
FROM clean GROUP BY education, education_num
