-- The copy source projected to its keys and copied value.
SELECT ticket, io_type, seq, value FROM copy_source
