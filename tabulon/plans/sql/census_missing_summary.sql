, per_column AS (
  SELECT 'age' AS column_name, 0 AS pos, count(*) FILTER (WHERE age IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'workclass' AS column_name, 1 AS pos, count(*) FILTER (WHERE workclass IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'fnlwgt' AS column_name, 2 AS pos, count(*) FILTER (WHERE fnlwgt IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'education' AS column_name, 3 AS pos, count(*) FILTER (WHERE education IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'education-num' AS column_name, 4 AS pos, count(*) FILTER (WHERE education_num IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'marital-status' AS column_name, 5 AS pos, count(*) FILTER (WHERE marital_status IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'occupation' AS column_name, 6 AS pos, count(*) FILTER (WHERE occupation IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'relationship' AS column_name, 7 AS pos, count(*) FILTER (WHERE relationship IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'race' AS column_name, 8 AS pos, count(*) FILTER (WHERE race IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'sex' AS column_name, 9 AS pos, count(*) FILTER (WHERE sex IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'capital-gain' AS column_name, 10 AS pos, count(*) FILTER (WHERE capital_gain IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'capital-loss' AS column_name, 11 AS pos, count(*) FILTER (WHERE capital_loss IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'hours-per-week' AS column_name, 12 AS pos, count(*) FILTER (WHERE hours_per_week IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'native-country' AS column_name, 13 AS pos, count(*) FILTER (WHERE native_country IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT 'income' AS column_name, 14 AS pos, count(*) FILTER (WHERE income IS NULL) AS null_count, count(*) AS denominator FROM ingest
  UNION ALL
  SELECT '*' AS column_name, 15 AS pos, count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE workclass IS NULL) + count(*) FILTER (WHERE fnlwgt IS NULL) + count(*) FILTER (WHERE education IS NULL) + count(*) FILTER (WHERE education_num IS NULL) + count(*) FILTER (WHERE marital_status IS NULL) + count(*) FILTER (WHERE occupation IS NULL) + count(*) FILTER (WHERE relationship IS NULL) + count(*) FILTER (WHERE race IS NULL) + count(*) FILTER (WHERE sex IS NULL) + count(*) FILTER (WHERE capital_gain IS NULL) + count(*) FILTER (WHERE capital_loss IS NULL) + count(*) FILTER (WHERE hours_per_week IS NULL) + count(*) FILTER (WHERE native_country IS NULL) + count(*) FILTER (WHERE income IS NULL) AS null_count, 15 * count(*) AS denominator FROM ingest
)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       CAST(round(CAST(CAST((100.0 * null_count / denominator) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS null_pct
FROM per_column WHERE null_count > 0 AND denominator > 0
