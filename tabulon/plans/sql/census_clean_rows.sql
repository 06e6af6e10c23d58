-- Census lines parsed into typed rows (ingest) and cleaned (clean), in DuckDB.
-- White space is the Unicode White_Space set: tab to CR, U+0085 and the Z categories.
split_lines AS (
  SELECT file_name, line_no, string_split(line, ',') AS parts
  FROM census_lines
  WHERE regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') <> ''
),
fields AS (
  SELECT file_name, line_no, len(parts) AS n_fields,
    nullif(regexp_replace(parts[1], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS age,
    nullif(regexp_replace(parts[2], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS workclass,
    nullif(regexp_replace(parts[3], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS fnlwgt,
    nullif(regexp_replace(parts[4], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS education,
    nullif(regexp_replace(parts[5], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS education_num,
    nullif(regexp_replace(parts[6], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS marital_status,
    nullif(regexp_replace(parts[7], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS occupation,
    nullif(regexp_replace(parts[8], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS relationship,
    nullif(regexp_replace(parts[9], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS race,
    nullif(regexp_replace(parts[10], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS sex,
    nullif(regexp_replace(parts[11], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS capital_gain,
    nullif(regexp_replace(parts[12], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS capital_loss,
    nullif(regexp_replace(parts[13], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS hours_per_week,
    nullif(regexp_replace(parts[14], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS native_country,
    nullif(regexp_replace(parts[15], '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '?') AS income
  FROM split_lines
),
ingest AS (
  SELECT file_name, line_no, CAST(age AS BIGINT) AS age, workclass, CAST(fnlwgt AS BIGINT) AS fnlwgt, education, CAST(education_num AS BIGINT) AS education_num, marital_status, occupation, relationship, race, sex, CAST(capital_gain AS BIGINT) AS capital_gain, CAST(capital_loss AS BIGINT) AS capital_loss, CAST(hours_per_week AS BIGINT) AS hours_per_week, native_country, income
  FROM fields
  WHERE n_fields = 15
    AND (age IS NULL OR (regexp_full_match(age, '[+-]?[0-9]+') AND TRY_CAST(age AS BIGINT) IS NOT NULL))
    AND (fnlwgt IS NULL OR (regexp_full_match(fnlwgt, '[+-]?[0-9]+') AND TRY_CAST(fnlwgt AS BIGINT) IS NOT NULL))
    AND (education_num IS NULL OR (regexp_full_match(education_num, '[+-]?[0-9]+') AND TRY_CAST(education_num AS BIGINT) IS NOT NULL))
    AND (capital_gain IS NULL OR (regexp_full_match(capital_gain, '[+-]?[0-9]+') AND TRY_CAST(capital_gain AS BIGINT) IS NOT NULL))
    AND (capital_loss IS NULL OR (regexp_full_match(capital_loss, '[+-]?[0-9]+') AND TRY_CAST(capital_loss AS BIGINT) IS NOT NULL))
    AND (hours_per_week IS NULL OR (regexp_full_match(hours_per_week, '[+-]?[0-9]+') AND TRY_CAST(hours_per_week AS BIGINT) IS NOT NULL))
),
labelled AS (
  SELECT file_name, line_no, age, coalesce(workclass, 'Unknown') AS workclass, fnlwgt, education,
         education_num, marital_status, coalesce(occupation, 'Unknown') AS occupation, relationship,
         race, sex, capital_gain, capital_loss, hours_per_week,
         coalesce(native_country, 'Unknown') AS native_country, income,
         CAST(CASE WHEN income = '>50K' THEN 1 ELSE 0 END AS INTEGER) AS income_label
  FROM ingest
),
clean AS (
  SELECT * EXCLUDE (copy_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY age, workclass, fnlwgt, education, education_num, marital_status, occupation, relationship, race, sex, capital_gain, capital_loss, hours_per_week, native_country, income, income_label ORDER BY file_name, line_no) AS copy_no
    FROM labelled)
  WHERE copy_no = 1
)
