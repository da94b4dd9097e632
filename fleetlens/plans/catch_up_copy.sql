-- The copied table after every captured change, the latest change per key deciding.
WITH
steps AS (
  SELECT ticket, io_type, seq, value, 2 AS operation, -1 AS commit_lsn, 0 AS change_no FROM copy_source
  UNION ALL
  SELECT ticket, io_type, seq, value, operation, commit_lsn, change_no
  FROM copy_changes WHERE operation IN (1, 2, 4)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket, io_type, seq ORDER BY commit_lsn DESC, change_no DESC) AS n
  FROM steps
)
SELECT ticket, io_type, seq, value FROM ranked WHERE n = 1 AND operation <> 1
