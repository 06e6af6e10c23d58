, counts AS (SELECT region, CAST(count(*) AS BIGINT) AS rows, CAST(row_number() OVER (ORDER BY count(*) DESC, min(struct_pack(f := file_name, p := pos))) AS INTEGER) AS count_rank FROM accepted GROUP BY region),
high AS (SELECT region, sum(amount) AS high_total FROM accepted WHERE amount >= 1000 GROUP BY region)
SELECT region, rows, coalesce(high_total, 0.0) AS high_total, count_rank FROM counts LEFT JOIN high USING (region)
