SELECT d.file_name, d.received_at, CASE WHEN NOT json_valid(content) THEN 'not valid JSON' ELSE 'top level is not an array' END AS reason FROM deliveries d WHERE NOT json_valid(content) OR json_type(content) <> 'ARRAY'
