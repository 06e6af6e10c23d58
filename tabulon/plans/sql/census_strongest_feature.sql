, corr_rows AS (
  SELECT 'age' AS feature, 0 AS pos, CAST(CASE WHEN var_pop(age) > 0 AND var_pop(income_label) > 0 THEN corr(age, income_label) END AS DOUBLE) AS r FROM clean
  UNION ALL
  SELECT 'fnlwgt' AS feature, 1 AS pos, CAST(CASE WHEN var_pop(fnlwgt) > 0 AND var_pop(income_label) > 0 THEN corr(fnlwgt, income_label) END AS DOUBLE) AS r FROM clean
  UNION ALL
  SELECT 'education-num' AS feature, 2 AS pos, CAST(CASE WHEN var_pop(education_num) > 0 AND var_pop(income_label) > 0 THEN corr(education_num, income_label) END AS DOUBLE) AS r FROM clean
  UNION ALL
  SELECT 'capital-gain' AS feature, 3 AS pos, CAST(CASE WHEN var_pop(capital_gain) > 0 AND var_pop(income_label) > 0 THEN corr(capital_gain, income_label) END AS DOUBLE) AS r FROM clean
  UNION ALL
  SELECT 'capital-loss' AS feature, 4 AS pos, CAST(CASE WHEN var_pop(capital_loss) > 0 AND var_pop(income_label) > 0 THEN corr(capital_loss, income_label) END AS DOUBLE) AS r FROM clean
  UNION ALL
  SELECT 'hours-per-week' AS feature, 5 AS pos, CAST(CASE WHEN var_pop(hours_per_week) > 0 AND var_pop(income_label) > 0 THEN corr(hours_per_week, income_label) END AS DOUBLE) AS r FROM clean
)
SELECT feature, r FROM corr_rows WHERE r IS NOT NULL ORDER BY abs(r) DESC, pos LIMIT 1
