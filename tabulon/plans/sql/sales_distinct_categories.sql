SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS rank FROM (SELECT DISTINCT category FROM accepted WHERE category IS NOT NULL)
