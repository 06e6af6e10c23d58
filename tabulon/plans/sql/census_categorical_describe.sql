SELECT column_name, count, "unique", top, freq FROM (SELECT 'workclass' AS column_name, CAST(sum(n) OVER () AS BIGINT) AS count,
       CAST(count(*) OVER () AS BIGINT) AS "unique", value AS top, CAST(n AS BIGINT) AS freq, n, first_row
FROM (SELECT workclass AS value, count(*) AS n, min(struct_pack(f := file_name, l := line_no)) AS first_row
      FROM clean WHERE workclass IS NOT NULL GROUP BY workclass) ORDER BY n DESC, first_row LIMIT 1)
UNION ALL
SELECT column_name, count, "unique", top, freq FROM (SELECT 'education' AS column_name, CAST(sum(n) OVER () AS BIGINT) AS count,
       CAST(count(*) OVER () AS BIGINT) AS "unique", value AS top, CAST(n AS BIGINT) AS freq, n, first_row
FROM (SELECT education AS value, count(*) AS n, min(struct_pack(f := file_name, l := line_no)) AS first_row
      FROM clean WHERE education IS NOT NULL GROUP BY education) ORDER BY n DESC, first_row LIMIT 1)
UNION ALL
SELECT column_name, count, "unique", top, freq FROM (SELECT 'marital-status' AS column_name, CAST(sum(n) OVER () AS BIGINT) AS count,
       CAST(count(*) OVER () AS BIGINT) AS "unique", value AS top, CAST(n AS BIGINT) AS freq, n, first_row
FROM (SELECT marital_status AS value, count(*) AS n, min(struct_pack(f := file_name, l := line_no)) AS first_row
      FROM clean WHERE marital_status IS NOT NULL GROUP BY marital_status) ORDER BY n DESC, first_row LIMIT 1)
UNION ALL
SELECT column_name, count, "unique", top, freq FROM (SELECT 'occupation' AS column_name, CAST(sum(n) OVER () AS BIGINT) AS count,
       CAST(count(*) OVER () AS BIGINT) AS "unique", value AS top, CAST(n AS BIGINT) AS freq, n, first_row
FROM (SELECT occupation AS value, count(*) AS n, min(struct_pack(f := file_name, l := line_no)) AS first_row
      FROM clean WHERE occupation IS NOT NULL GROUP BY occupation) ORDER BY n DESC, first_row LIMIT 1)
UNION ALL
SELECT column_name, count, "unique", top, freq FROM (SELECT 'relationship' AS column_name, CAST(sum(n) OVER () AS BIGINT) AS count,
       CAST(count(*) OVER () AS BIGINT) AS "unique", value AS top, CAST(n AS BIGINT) AS freq, n, first_row
FROM (SELECT relationship AS value, count(*) AS n, min(struct_pack(f := file_name, l := line_no)) AS first_row
      FROM clean WHERE relationship IS NOT NULL GROUP BY relationship) ORDER BY n DESC, first_row LIMIT 1)
UNION ALL
SELECT column_name, count, "unique", top, freq FROM (SELECT 'race' AS column_name, CAST(sum(n) OVER () AS BIGINT) AS count,
       CAST(count(*) OVER () AS BIGINT) AS "unique", value AS top, CAST(n AS BIGINT) AS freq, n, first_row
FROM (SELECT race AS value, count(*) AS n, min(struct_pack(f := file_name, l := line_no)) AS first_row
      FROM clean WHERE race IS NOT NULL GROUP BY race) ORDER BY n DESC, first_row LIMIT 1)
UNION ALL
SELECT column_name, count, "unique", top, freq FROM (SELECT 'sex' AS column_name, CAST(sum(n) OVER () AS BIGINT) AS count,
       CAST(count(*) OVER () AS BIGINT) AS "unique", value AS top, CAST(n AS BIGINT) AS freq, n, first_row
FROM (SELECT sex AS value, count(*) AS n, min(struct_pack(f := file_name, l := line_no)) AS first_row
      FROM clean WHERE sex IS NOT NULL GROUP BY sex) ORDER BY n DESC, first_row LIMIT 1)
UNION ALL
SELECT column_name, count, "unique", top, freq FROM (SELECT 'native-country' AS column_name, CAST(sum(n) OVER () AS BIGINT) AS count,
       CAST(count(*) OVER () AS BIGINT) AS "unique", value AS top, CAST(n AS BIGINT) AS freq, n, first_row
FROM (SELECT native_country AS value, count(*) AS n, min(struct_pack(f := file_name, l := line_no)) AS first_row
      FROM clean WHERE native_country IS NOT NULL GROUP BY native_country) ORDER BY n DESC, first_row LIMIT 1)
UNION ALL
SELECT column_name, count, "unique", top, freq FROM (SELECT 'income' AS column_name, CAST(sum(n) OVER () AS BIGINT) AS count,
       CAST(count(*) OVER () AS BIGINT) AS "unique", value AS top, CAST(n AS BIGINT) AS freq, n, first_row
FROM (SELECT income AS value, count(*) AS n, min(struct_pack(f := file_name, l := line_no)) AS first_row
      FROM clean WHERE income IS NOT NULL GROUP BY income) ORDER BY n DESC, first_row LIMIT 1)
