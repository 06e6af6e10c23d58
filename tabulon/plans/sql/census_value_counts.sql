SELECT 'workclass' AS column_name, workclass AS value, CAST(count(*) AS BIGINT) AS rows FROM ingest GROUP BY workclass
UNION ALL
SELECT 'occupation' AS column_name, occupation AS value, CAST(count(*) AS BIGINT) AS rows FROM ingest GROUP BY occupation
UNION ALL
SELECT 'native-country' AS column_name, native_country AS value, CAST(count(*) AS BIGINT) AS rows FROM ingest GROUP BY native_country
UNION ALL
SELECT 'income' AS column_name, income AS value, CAST(count(*) AS BIGINT) AS rows FROM ingest GROUP BY income
