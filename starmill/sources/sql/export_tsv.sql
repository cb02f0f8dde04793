SELECT nullif(COLUMNS(* EXCLUDE (ingestion_timestamp))::VARCHAR, '')
FROM reviews
