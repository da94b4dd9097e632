-- Rows of every listed rollover file (each file listed once).
SELECT source_server, file_name, file_offset, timestamp_utc, event_data FROM login_events
