, errs AS (SELECT file_name, pos, CASE WHEN kind <> 'object' THEN 'not an object'
       WHEN region_type = 'absent' THEN 'missing region' WHEN category_type = 'absent' THEN 'missing category'
       WHEN amount_type = 'absent' THEN 'missing amount' WHEN month_type = 'absent' THEN 'missing month'
       WHEN region_type <> 'string' OR regexp_replace(region, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') = '' THEN 'region is not a non-blank string'
       WHEN category_type <> 'string' OR regexp_replace(category, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') = '' THEN 'category is not a non-blank string'
       WHEN month_type <> 'string' OR regexp_replace(month, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') = '' THEN 'month is not a non-blank string'
       WHEN amount_type <> 'number' THEN 'amount is not a number' END AS error FROM scan)
SELECT file_name, CAST(min(pos) AS INTEGER) AS pos, arg_min(error, pos) AS error FROM errs WHERE error IS NOT NULL GROUP BY file_name
