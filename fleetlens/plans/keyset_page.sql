-- The first 5000 rows in key order.
SELECT ticket, io_type, seq, value FROM copy_source ORDER BY ticket, io_type, seq LIMIT 5000
