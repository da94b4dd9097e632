-- The streamed copy target holds every source row exactly once.
SELECT ticket, io_type, seq, value FROM copy_source
