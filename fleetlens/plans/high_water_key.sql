-- The greatest key of the first 5000 rows in key order.
SELECT ticket, io_type, seq FROM (
  SELECT ticket, io_type, seq FROM copy_source ORDER BY ticket, io_type, seq LIMIT 5000)
ORDER BY ticket DESC, io_type DESC, seq DESC LIMIT 1
