SELECT income,
       CAST(round(CAST(CAST((avg(age)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_age,
       CAST(round(CAST(CAST((avg(fnlwgt)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_fnlwgt,
       CAST(round(CAST(CAST((avg(education_num)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_education_num,
       CAST(round(CAST(CAST((avg(capital_gain)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_capital_gain,
       CAST(round(CAST(CAST((avg(capital_loss)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_capital_loss,
       CAST(round(CAST(CAST((avg(hours_per_week)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_hours_per_week
FROM clean GROUP BY income
