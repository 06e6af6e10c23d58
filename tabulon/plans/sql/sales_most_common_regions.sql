SELECT region, CAST(count(*) AS BIGINT) AS rows, CAST(row_number() OVER (ORDER BY count(*) DESC, min(struct_pack(f := file_name, p := pos))) AS INTEGER) AS rank FROM accepted GROUP BY region
