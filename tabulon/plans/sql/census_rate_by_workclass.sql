SELECT workclass, CAST(count(*) AS BIGINT) AS rows,
       CAST(round(CAST(CAST((100.0 * sum(income_label) / count(*)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS positive_pct,
       count(*) >= 100 AS included
FROM clean GROUP BY workclass
