-- Rows by envelope time; the registered job leaves the window open.
SELECT source_server, file_name, file_offset, timestamp_utc, event_data FROM login_events
