-- The final copy target holds every source row exactly once, unchanged.
SELECT ticket, io_type, seq, value FROM copy_source
