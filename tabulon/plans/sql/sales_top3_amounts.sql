SELECT CAST(row_number() OVER (ORDER BY amount DESC, file_name, pos) AS INTEGER) AS rank, file_name, pos, month, region, amount, category FROM accepted ORDER BY amount DESC, file_name, pos LIMIT 3
