SELECT * FROM ingest ORDER BY file_name, line_no LIMIT 5
