, q AS (
  SELECT income, quantile_cont(hours_per_week, 0.25) AS q1, quantile_cont(hours_per_week, 0.5) AS median,
         quantile_cont(hours_per_week, 0.75) AS q3
  FROM clean WHERE hours_per_week IS NOT NULL GROUP BY income)
SELECT q.income, q1, median, q3, q3 - q1 AS iqr,
       CAST(min(hours_per_week) FILTER (WHERE hours_per_week >= q1 - 1.5 * (q3 - q1)) AS DOUBLE) AS lower_whisker,
       CAST(max(hours_per_week) FILTER (WHERE hours_per_week <= q3 + 1.5 * (q3 - q1)) AS DOUBLE) AS upper_whisker,
       CAST(count(*) FILTER (WHERE hours_per_week < q1 - 1.5 * (q3 - q1) OR hours_per_week > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM clean JOIN q USING (income) WHERE hours_per_week IS NOT NULL
GROUP BY q.income, q1, median, q3
