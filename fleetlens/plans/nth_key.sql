-- The 5000th key in key order.
SELECT ticket, io_type, seq FROM copy_source ORDER BY ticket, io_type, seq LIMIT 1 OFFSET 4999
