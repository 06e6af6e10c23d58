SELECT 'age' AS column_name, CAST(count(age) AS BIGINT) AS count, avg(age) AS mean, CASE WHEN count(age) >= 2 THEN stddev_samp(age) END AS std, CAST(min(age) AS DOUBLE) AS min,
       quantile_cont(age, 0.25) AS q25, quantile_cont(age, 0.5) AS q50, quantile_cont(age, 0.75) AS q75, CAST(max(age) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'fnlwgt' AS column_name, CAST(count(fnlwgt) AS BIGINT) AS count, avg(fnlwgt) AS mean, CASE WHEN count(fnlwgt) >= 2 THEN stddev_samp(fnlwgt) END AS std, CAST(min(fnlwgt) AS DOUBLE) AS min,
       quantile_cont(fnlwgt, 0.25) AS q25, quantile_cont(fnlwgt, 0.5) AS q50, quantile_cont(fnlwgt, 0.75) AS q75, CAST(max(fnlwgt) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'education-num' AS column_name, CAST(count(education_num) AS BIGINT) AS count, avg(education_num) AS mean, CASE WHEN count(education_num) >= 2 THEN stddev_samp(education_num) END AS std, CAST(min(education_num) AS DOUBLE) AS min,
       quantile_cont(education_num, 0.25) AS q25, quantile_cont(education_num, 0.5) AS q50, quantile_cont(education_num, 0.75) AS q75, CAST(max(education_num) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'capital-gain' AS column_name, CAST(count(capital_gain) AS BIGINT) AS count, avg(capital_gain) AS mean, CASE WHEN count(capital_gain) >= 2 THEN stddev_samp(capital_gain) END AS std, CAST(min(capital_gain) AS DOUBLE) AS min,
       quantile_cont(capital_gain, 0.25) AS q25, quantile_cont(capital_gain, 0.5) AS q50, quantile_cont(capital_gain, 0.75) AS q75, CAST(max(capital_gain) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'capital-loss' AS column_name, CAST(count(capital_loss) AS BIGINT) AS count, avg(capital_loss) AS mean, CASE WHEN count(capital_loss) >= 2 THEN stddev_samp(capital_loss) END AS std, CAST(min(capital_loss) AS DOUBLE) AS min,
       quantile_cont(capital_loss, 0.25) AS q25, quantile_cont(capital_loss, 0.5) AS q50, quantile_cont(capital_loss, 0.75) AS q75, CAST(max(capital_loss) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'hours-per-week' AS column_name, CAST(count(hours_per_week) AS BIGINT) AS count, avg(hours_per_week) AS mean, CASE WHEN count(hours_per_week) >= 2 THEN stddev_samp(hours_per_week) END AS std, CAST(min(hours_per_week) AS DOUBLE) AS min,
       quantile_cont(hours_per_week, 0.25) AS q25, quantile_cont(hours_per_week, 0.5) AS q50, quantile_cont(hours_per_week, 0.75) AS q75, CAST(max(hours_per_week) AS DOUBLE) AS max FROM clean
