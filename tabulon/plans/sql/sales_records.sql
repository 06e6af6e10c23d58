-- Sales files scanned, validated and quarantined, in DuckDB.
latest AS (
  SELECT file_name, max(received_at) AS received_at FROM sales_files GROUP BY file_name
),
deliveries AS (
  SELECT s.file_name, s.received_at, s.content FROM sales_files s JOIN latest USING (file_name, received_at)
),
arrays AS (
  SELECT file_name, json_extract(content, '$[*]') AS items
  FROM deliveries WHERE json_valid(content) AND json_type(content) = 'ARRAY'
),
elements AS (
  SELECT file_name, CAST(unnest(range(len(items))) + 1 AS INTEGER) AS pos, unnest(items) AS el FROM arrays
),
typed AS (
  SELECT file_name, pos, el, CASE WHEN json_type(el) IS NULL THEN NULL ELSE CASE json_type(el) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS kind,
         CASE WHEN json_type(el) = 'OBJECT' THEN coalesce(CASE WHEN json_type(el, '$.region') IS NULL THEN NULL ELSE CASE json_type(el, '$.region') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END, 'absent') ELSE 'absent' END AS region_type,
         CASE WHEN json_type(el) = 'OBJECT' THEN coalesce(CASE WHEN json_type(el, '$.category') IS NULL THEN NULL ELSE CASE json_type(el, '$.category') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END, 'absent') ELSE 'absent' END AS category_type,
         CASE WHEN json_type(el) = 'OBJECT' THEN coalesce(CASE WHEN json_type(el, '$.amount') IS NULL THEN NULL ELSE CASE json_type(el, '$.amount') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END, 'absent') ELSE 'absent' END AS amount_type,
         CASE WHEN json_type(el) = 'OBJECT' THEN coalesce(CASE WHEN json_type(el, '$.month') IS NULL THEN NULL ELSE CASE json_type(el, '$.month') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END, 'absent') ELSE 'absent' END AS month_type
  FROM elements
),
scan AS (
  SELECT file_name, pos, kind, region_type, category_type, amount_type, month_type,
         CASE WHEN region_type = 'string' THEN json_extract_string(el, '$.region') END AS region,
         CASE WHEN category_type = 'string' THEN json_extract_string(el, '$.category') END AS category,
         CASE WHEN amount_type = 'number' THEN CAST(json_extract(el, '$.amount') AS DOUBLE) END AS amount,
         CASE WHEN month_type = 'string' THEN json_extract_string(el, '$.month') END AS month
  FROM typed
),
checked AS (
  SELECT *, list_filter([
      CASE WHEN kind <> 'object' OR month_type <> 'string' OR regexp_replace(month, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') = '' THEN 'month' END,
      CASE WHEN kind <> 'object' OR region_type <> 'string' OR length(region) < 1 THEN 'region' END,
      CASE WHEN kind <> 'object' OR amount_type <> 'number' OR NOT (amount > 0) THEN 'amount' END,
      CASE WHEN kind <> 'object' OR category_type NOT IN ('string', 'null', 'absent') THEN 'category' END
    ], lambda x: x IS NOT NULL) AS errors
  FROM scan
),
quarantine AS (
  SELECT file_name, pos, len(errors) = 0 AS accepted, errors,
         CASE WHEN len(errors) = 0 THEN month END AS month, CASE WHEN len(errors) = 0 THEN region END AS region,
         CASE WHEN len(errors) = 0 THEN amount END AS amount, CASE WHEN len(errors) = 0 THEN category END AS category
  FROM checked
),
accepted AS (
  SELECT file_name, pos, month, region, amount, category FROM quarantine WHERE accepted
)
