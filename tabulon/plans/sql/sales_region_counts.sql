SELECT region, CAST(count(*) AS BIGINT) AS rows FROM accepted GROUP BY region
