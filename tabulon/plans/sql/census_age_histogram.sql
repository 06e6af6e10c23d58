, r AS (SELECT CAST(min(age) AS DOUBLE) AS lo, CAST(max(age) AS DOUBLE) AS hi FROM clean WHERE age IS NOT NULL),
p AS (SELECT lo, hi, CASE WHEN hi = lo THEN 1 ELSE 30 END AS nb, CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / 30 END AS w FROM r),
g AS (SELECT income, CAST(age AS DOUBLE) AS v FROM clean WHERE age IS NOT NULL),
b AS (SELECT income, CAST(least(greatest(floor((v - lo) / w), 0), nb - 1) AS BIGINT) AS guess, v, lo, w, nb FROM g, p),
binned AS (SELECT income, CAST(CASE WHEN v < lo + guess * w THEN guess - 1 WHEN v >= lo + (guess + 1) * w AND guess < nb - 1 THEN guess + 1 ELSE guess END AS BIGINT) + 1 AS bin FROM b),
counts AS (SELECT income, bin, count(*) AS rows FROM binned GROUP BY income, bin),
classes AS (SELECT income, sum(rows) AS class_rows FROM counts GROUP BY income),
grid AS (SELECT income, class_rows, CAST(unnest(range(1, nb + 1)) AS BIGINT) AS bin FROM classes, p)
SELECT grid.income, CAST(grid.bin AS INTEGER) AS bin, lo + (grid.bin - 1) * w AS bin_start,
       CASE WHEN nb = 1 THEN hi ELSE lo + grid.bin * w END AS bin_end,
       CAST(coalesce(counts.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(counts.rows, 0) AS DOUBLE) / class_rows / w AS density
FROM grid LEFT JOIN counts ON grid.income = counts.income AND grid.bin = counts.bin, p
