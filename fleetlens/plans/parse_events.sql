-- Rows whose payload is a complete <event> document.
SELECT source_server, file_name, file_offset, timestamp_utc, event_data
FROM login_events
WHERE event_data LIKE '<event %</event>'
