SELECT income, CAST(count(*) AS BIGINT) AS rows,
       CAST(round(CAST(CAST((100.0 * count(*) / sum(count(*)) OVER ()) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct
FROM clean GROUP BY income
