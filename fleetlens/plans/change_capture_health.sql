-- Databases with change capture on: what is captured, and whether the log is
-- held for a capture job that does not run.
WITH
latest AS (
  SELECT source_server, name AS database_name, bool_or(is_cdc_enabled = 1) AS enabled,
         COALESCE(bool_or(log_reuse_wait_desc = 'REPLICATION'), false) AS log_held
  FROM (SELECT *, max(observed_at) OVER (PARTITION BY source_server, name) AS newest FROM database_states)
  WHERE observed_at = newest GROUP BY ALL
),
tables AS (
  SELECT source_server, database_name, count(*) AS instances, sum(COALESCE(len(captured_columns), 0)) AS n_columns
  FROM (SELECT DISTINCT source_server, database_name, id, captured_columns
        FROM server_catalogs WHERE catalog = 'capture_tables')
  GROUP BY ALL
),
jobs AS (
  SELECT source_server, database_name, bool_or(lower(job_type) = 'capture' AND enabled = 1) AS running,
         max(retention) FILTER (lower(job_type) = 'cleanup') AS retention_minutes
  FROM server_catalogs WHERE catalog = 'capture_jobs' GROUP BY ALL
)
SELECT source_server, database_name, COALESCE(instances, 0) AS instances, COALESCE(n_columns, 0) AS captured_columns,
       COALESCE(running, false) AS capture_running, retention_minutes, log_held,
       log_held AND NOT COALESCE(running, false) AS blocked
FROM latest LEFT JOIN tables USING (source_server, database_name) LEFT JOIN jobs USING (source_server, database_name)
WHERE enabled
