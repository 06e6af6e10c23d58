SELECT value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS rank
FROM (SELECT DISTINCT income AS value FROM ingest WHERE income IS NOT NULL)
