SELECT * FROM ingest
