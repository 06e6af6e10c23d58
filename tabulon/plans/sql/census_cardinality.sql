SELECT 'workclass' AS column_name, CAST(count(DISTINCT workclass) AS BIGINT) AS distinct_count FROM clean
UNION ALL
SELECT 'education' AS column_name, CAST(count(DISTINCT education) AS BIGINT) AS distinct_count FROM clean
UNION ALL
SELECT 'marital-status' AS column_name, CAST(count(DISTINCT marital_status) AS BIGINT) AS distinct_count FROM clean
UNION ALL
SELECT 'occupation' AS column_name, CAST(count(DISTINCT occupation) AS BIGINT) AS distinct_count FROM clean
UNION ALL
SELECT 'relationship' AS column_name, CAST(count(DISTINCT relationship) AS BIGINT) AS distinct_count FROM clean
UNION ALL
SELECT 'race' AS column_name, CAST(count(DISTINCT race) AS BIGINT) AS distinct_count FROM clean
UNION ALL
SELECT 'sex' AS column_name, CAST(count(DISTINCT sex) AS BIGINT) AS distinct_count FROM clean
UNION ALL
SELECT 'native-country' AS column_name, CAST(count(DISTINCT native_country) AS BIGINT) AS distinct_count FROM clean
UNION ALL
SELECT 'income' AS column_name, CAST(count(DISTINCT income) AS BIGINT) AS distinct_count FROM clean
