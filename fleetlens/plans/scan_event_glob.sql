-- Rows of the rollover files matching '*.xel', ignoring case.
SELECT source_server, file_name, file_offset, timestamp_utc, event_data
FROM login_events WHERE lower(file_name) LIKE '%.xel'
