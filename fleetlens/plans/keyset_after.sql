-- Rows after an absent cursor: the whole table.
SELECT ticket, io_type, seq, value FROM copy_source
