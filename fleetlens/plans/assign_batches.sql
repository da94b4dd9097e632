-- Copy batch of every row: consecutive key ranges of 5000 rows.
SELECT ticket, io_type, seq,
       (row_number() OVER (ORDER BY ticket, io_type, seq) - 1) // 5000 + 1 AS batch_no
FROM copy_source
