SELECT 'age' AS x, 'age' AS y, CAST(CASE WHEN var_pop(age) > 0 THEN 1.0 END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'age' AS x, 'fnlwgt' AS y, CAST(CASE WHEN var_pop(age) FILTER (WHERE age IS NOT NULL AND fnlwgt IS NOT NULL) > 0 AND var_pop(fnlwgt) FILTER (WHERE age IS NOT NULL AND fnlwgt IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(age, fnlwgt))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'age' AS x, 'education-num' AS y, CAST(CASE WHEN var_pop(age) FILTER (WHERE age IS NOT NULL AND education_num IS NOT NULL) > 0 AND var_pop(education_num) FILTER (WHERE age IS NOT NULL AND education_num IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(age, education_num))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'age' AS x, 'capital-gain' AS y, CAST(CASE WHEN var_pop(age) FILTER (WHERE age IS NOT NULL AND capital_gain IS NOT NULL) > 0 AND var_pop(capital_gain) FILTER (WHERE age IS NOT NULL AND capital_gain IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(age, capital_gain))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'age' AS x, 'capital-loss' AS y, CAST(CASE WHEN var_pop(age) FILTER (WHERE age IS NOT NULL AND capital_loss IS NOT NULL) > 0 AND var_pop(capital_loss) FILTER (WHERE age IS NOT NULL AND capital_loss IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(age, capital_loss))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'age' AS x, 'hours-per-week' AS y, CAST(CASE WHEN var_pop(age) FILTER (WHERE age IS NOT NULL AND hours_per_week IS NOT NULL) > 0 AND var_pop(hours_per_week) FILTER (WHERE age IS NOT NULL AND hours_per_week IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(age, hours_per_week))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'age' AS x, 'income_label' AS y, CAST(CASE WHEN var_pop(age) FILTER (WHERE age IS NOT NULL AND income_label IS NOT NULL) > 0 AND var_pop(income_label) FILTER (WHERE age IS NOT NULL AND income_label IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(age, income_label))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'fnlwgt' AS x, 'age' AS y, CAST(CASE WHEN var_pop(fnlwgt) FILTER (WHERE fnlwgt IS NOT NULL AND age IS NOT NULL) > 0 AND var_pop(age) FILTER (WHERE fnlwgt IS NOT NULL AND age IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(fnlwgt, age))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'fnlwgt' AS x, 'fnlwgt' AS y, CAST(CASE WHEN var_pop(fnlwgt) > 0 THEN 1.0 END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'fnlwgt' AS x, 'education-num' AS y, CAST(CASE WHEN var_pop(fnlwgt) FILTER (WHERE fnlwgt IS NOT NULL AND education_num IS NOT NULL) > 0 AND var_pop(education_num) FILTER (WHERE fnlwgt IS NOT NULL AND education_num IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(fnlwgt, education_num))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'fnlwgt' AS x, 'capital-gain' AS y, CAST(CASE WHEN var_pop(fnlwgt) FILTER (WHERE fnlwgt IS NOT NULL AND capital_gain IS NOT NULL) > 0 AND var_pop(capital_gain) FILTER (WHERE fnlwgt IS NOT NULL AND capital_gain IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(fnlwgt, capital_gain))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'fnlwgt' AS x, 'capital-loss' AS y, CAST(CASE WHEN var_pop(fnlwgt) FILTER (WHERE fnlwgt IS NOT NULL AND capital_loss IS NOT NULL) > 0 AND var_pop(capital_loss) FILTER (WHERE fnlwgt IS NOT NULL AND capital_loss IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(fnlwgt, capital_loss))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'fnlwgt' AS x, 'hours-per-week' AS y, CAST(CASE WHEN var_pop(fnlwgt) FILTER (WHERE fnlwgt IS NOT NULL AND hours_per_week IS NOT NULL) > 0 AND var_pop(hours_per_week) FILTER (WHERE fnlwgt IS NOT NULL AND hours_per_week IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(fnlwgt, hours_per_week))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'fnlwgt' AS x, 'income_label' AS y, CAST(CASE WHEN var_pop(fnlwgt) FILTER (WHERE fnlwgt IS NOT NULL AND income_label IS NOT NULL) > 0 AND var_pop(income_label) FILTER (WHERE fnlwgt IS NOT NULL AND income_label IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(fnlwgt, income_label))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'education-num' AS x, 'age' AS y, CAST(CASE WHEN var_pop(education_num) FILTER (WHERE education_num IS NOT NULL AND age IS NOT NULL) > 0 AND var_pop(age) FILTER (WHERE education_num IS NOT NULL AND age IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(education_num, age))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'education-num' AS x, 'fnlwgt' AS y, CAST(CASE WHEN var_pop(education_num) FILTER (WHERE education_num IS NOT NULL AND fnlwgt IS NOT NULL) > 0 AND var_pop(fnlwgt) FILTER (WHERE education_num IS NOT NULL AND fnlwgt IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(education_num, fnlwgt))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'education-num' AS x, 'education-num' AS y, CAST(CASE WHEN var_pop(education_num) > 0 THEN 1.0 END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'education-num' AS x, 'capital-gain' AS y, CAST(CASE WHEN var_pop(education_num) FILTER (WHERE education_num IS NOT NULL AND capital_gain IS NOT NULL) > 0 AND var_pop(capital_gain) FILTER (WHERE education_num IS NOT NULL AND capital_gain IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(education_num, capital_gain))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'education-num' AS x, 'capital-loss' AS y, CAST(CASE WHEN var_pop(education_num) FILTER (WHERE education_num IS NOT NULL AND capital_loss IS NOT NULL) > 0 AND var_pop(capital_loss) FILTER (WHERE education_num IS NOT NULL AND capital_loss IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(education_num, capital_loss))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'education-num' AS x, 'hours-per-week' AS y, CAST(CASE WHEN var_pop(education_num) FILTER (WHERE education_num IS NOT NULL AND hours_per_week IS NOT NULL) > 0 AND var_pop(hours_per_week) FILTER (WHERE education_num IS NOT NULL AND hours_per_week IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(education_num, hours_per_week))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'education-num' AS x, 'income_label' AS y, CAST(CASE WHEN var_pop(education_num) FILTER (WHERE education_num IS NOT NULL AND income_label IS NOT NULL) > 0 AND var_pop(income_label) FILTER (WHERE education_num IS NOT NULL AND income_label IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(education_num, income_label))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-gain' AS x, 'age' AS y, CAST(CASE WHEN var_pop(capital_gain) FILTER (WHERE capital_gain IS NOT NULL AND age IS NOT NULL) > 0 AND var_pop(age) FILTER (WHERE capital_gain IS NOT NULL AND age IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(capital_gain, age))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-gain' AS x, 'fnlwgt' AS y, CAST(CASE WHEN var_pop(capital_gain) FILTER (WHERE capital_gain IS NOT NULL AND fnlwgt IS NOT NULL) > 0 AND var_pop(fnlwgt) FILTER (WHERE capital_gain IS NOT NULL AND fnlwgt IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(capital_gain, fnlwgt))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-gain' AS x, 'education-num' AS y, CAST(CASE WHEN var_pop(capital_gain) FILTER (WHERE capital_gain IS NOT NULL AND education_num IS NOT NULL) > 0 AND var_pop(education_num) FILTER (WHERE capital_gain IS NOT NULL AND education_num IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(capital_gain, education_num))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-gain' AS x, 'capital-gain' AS y, CAST(CASE WHEN var_pop(capital_gain) > 0 THEN 1.0 END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-gain' AS x, 'capital-loss' AS y, CAST(CASE WHEN var_pop(capital_gain) FILTER (WHERE capital_gain IS NOT NULL AND capital_loss IS NOT NULL) > 0 AND var_pop(capital_loss) FILTER (WHERE capital_gain IS NOT NULL AND capital_loss IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(capital_gain, capital_loss))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-gain' AS x, 'hours-per-week' AS y, CAST(CASE WHEN var_pop(capital_gain) FILTER (WHERE capital_gain IS NOT NULL AND hours_per_week IS NOT NULL) > 0 AND var_pop(hours_per_week) FILTER (WHERE capital_gain IS NOT NULL AND hours_per_week IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(capital_gain, hours_per_week))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-gain' AS x, 'income_label' AS y, CAST(CASE WHEN var_pop(capital_gain) FILTER (WHERE capital_gain IS NOT NULL AND income_label IS NOT NULL) > 0 AND var_pop(income_label) FILTER (WHERE capital_gain IS NOT NULL AND income_label IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(capital_gain, income_label))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-loss' AS x, 'age' AS y, CAST(CASE WHEN var_pop(capital_loss) FILTER (WHERE capital_loss IS NOT NULL AND age IS NOT NULL) > 0 AND var_pop(age) FILTER (WHERE capital_loss IS NOT NULL AND age IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(capital_loss, age))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-loss' AS x, 'fnlwgt' AS y, CAST(CASE WHEN var_pop(capital_loss) FILTER (WHERE capital_loss IS NOT NULL AND fnlwgt IS NOT NULL) > 0 AND var_pop(fnlwgt) FILTER (WHERE capital_loss IS NOT NULL AND fnlwgt IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(capital_loss, fnlwgt))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-loss' AS x, 'education-num' AS y, CAST(CASE WHEN var_pop(capital_loss) FILTER (WHERE capital_loss IS NOT NULL AND education_num IS NOT NULL) > 0 AND var_pop(education_num) FILTER (WHERE capital_loss IS NOT NULL AND education_num IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(capital_loss, education_num))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-loss' AS x, 'capital-gain' AS y, CAST(CASE WHEN var_pop(capital_loss) FILTER (WHERE capital_loss IS NOT NULL AND capital_gain IS NOT NULL) > 0 AND var_pop(capital_gain) FILTER (WHERE capital_loss IS NOT NULL AND capital_gain IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(capital_loss, capital_gain))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-loss' AS x, 'capital-loss' AS y, CAST(CASE WHEN var_pop(capital_loss) > 0 THEN 1.0 END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-loss' AS x, 'hours-per-week' AS y, CAST(CASE WHEN var_pop(capital_loss) FILTER (WHERE capital_loss IS NOT NULL AND hours_per_week IS NOT NULL) > 0 AND var_pop(hours_per_week) FILTER (WHERE capital_loss IS NOT NULL AND hours_per_week IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(capital_loss, hours_per_week))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'capital-loss' AS x, 'income_label' AS y, CAST(CASE WHEN var_pop(capital_loss) FILTER (WHERE capital_loss IS NOT NULL AND income_label IS NOT NULL) > 0 AND var_pop(income_label) FILTER (WHERE capital_loss IS NOT NULL AND income_label IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(capital_loss, income_label))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'hours-per-week' AS x, 'age' AS y, CAST(CASE WHEN var_pop(hours_per_week) FILTER (WHERE hours_per_week IS NOT NULL AND age IS NOT NULL) > 0 AND var_pop(age) FILTER (WHERE hours_per_week IS NOT NULL AND age IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(hours_per_week, age))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'hours-per-week' AS x, 'fnlwgt' AS y, CAST(CASE WHEN var_pop(hours_per_week) FILTER (WHERE hours_per_week IS NOT NULL AND fnlwgt IS NOT NULL) > 0 AND var_pop(fnlwgt) FILTER (WHERE hours_per_week IS NOT NULL AND fnlwgt IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(hours_per_week, fnlwgt))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'hours-per-week' AS x, 'education-num' AS y, CAST(CASE WHEN var_pop(hours_per_week) FILTER (WHERE hours_per_week IS NOT NULL AND education_num IS NOT NULL) > 0 AND var_pop(education_num) FILTER (WHERE hours_per_week IS NOT NULL AND education_num IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(hours_per_week, education_num))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'hours-per-week' AS x, 'capital-gain' AS y, CAST(CASE WHEN var_pop(hours_per_week) FILTER (WHERE hours_per_week IS NOT NULL AND capital_gain IS NOT NULL) > 0 AND var_pop(capital_gain) FILTER (WHERE hours_per_week IS NOT NULL AND capital_gain IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(hours_per_week, capital_gain))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'hours-per-week' AS x, 'capital-loss' AS y, CAST(CASE WHEN var_pop(hours_per_week) FILTER (WHERE hours_per_week IS NOT NULL AND capital_loss IS NOT NULL) > 0 AND var_pop(capital_loss) FILTER (WHERE hours_per_week IS NOT NULL AND capital_loss IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(hours_per_week, capital_loss))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'hours-per-week' AS x, 'hours-per-week' AS y, CAST(CASE WHEN var_pop(hours_per_week) > 0 THEN 1.0 END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'hours-per-week' AS x, 'income_label' AS y, CAST(CASE WHEN var_pop(hours_per_week) FILTER (WHERE hours_per_week IS NOT NULL AND income_label IS NOT NULL) > 0 AND var_pop(income_label) FILTER (WHERE hours_per_week IS NOT NULL AND income_label IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(hours_per_week, income_label))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'income_label' AS x, 'age' AS y, CAST(CASE WHEN var_pop(income_label) FILTER (WHERE income_label IS NOT NULL AND age IS NOT NULL) > 0 AND var_pop(age) FILTER (WHERE income_label IS NOT NULL AND age IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(income_label, age))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'income_label' AS x, 'fnlwgt' AS y, CAST(CASE WHEN var_pop(income_label) FILTER (WHERE income_label IS NOT NULL AND fnlwgt IS NOT NULL) > 0 AND var_pop(fnlwgt) FILTER (WHERE income_label IS NOT NULL AND fnlwgt IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(income_label, fnlwgt))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'income_label' AS x, 'education-num' AS y, CAST(CASE WHEN var_pop(income_label) FILTER (WHERE income_label IS NOT NULL AND education_num IS NOT NULL) > 0 AND var_pop(education_num) FILTER (WHERE income_label IS NOT NULL AND education_num IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(income_label, education_num))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'income_label' AS x, 'capital-gain' AS y, CAST(CASE WHEN var_pop(income_label) FILTER (WHERE income_label IS NOT NULL AND capital_gain IS NOT NULL) > 0 AND var_pop(capital_gain) FILTER (WHERE income_label IS NOT NULL AND capital_gain IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(income_label, capital_gain))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'income_label' AS x, 'capital-loss' AS y, CAST(CASE WHEN var_pop(income_label) FILTER (WHERE income_label IS NOT NULL AND capital_loss IS NOT NULL) > 0 AND var_pop(capital_loss) FILTER (WHERE income_label IS NOT NULL AND capital_loss IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(income_label, capital_loss))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'income_label' AS x, 'hours-per-week' AS y, CAST(CASE WHEN var_pop(income_label) FILTER (WHERE income_label IS NOT NULL AND hours_per_week IS NOT NULL) > 0 AND var_pop(hours_per_week) FILTER (WHERE income_label IS NOT NULL AND hours_per_week IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, corr(income_label, hours_per_week))) END AS DOUBLE) AS r FROM clean
UNION ALL
SELECT 'income_label' AS x, 'income_label' AS y, CAST(CASE WHEN var_pop(income_label) > 0 THEN 1.0 END AS DOUBLE) AS r FROM clean
