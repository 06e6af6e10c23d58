SELECT region, sum(amount) AS total, CAST(count(*) AS BIGINT) AS rows FROM accepted WHERE amount >= 1000 GROUP BY region
