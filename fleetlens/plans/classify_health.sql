-- warn / good labels of the status columns of every database snapshot.
WITH cells AS (
  SELECT source_server, database_id, observed_at, 'state_desc' AS column_name, state_desc AS value FROM database_states
  UNION ALL
  SELECT source_server, database_id, observed_at, 'log_reuse_wait_desc', log_reuse_wait_desc FROM database_states
)
SELECT *, CASE WHEN regexp_matches(value, '(UNREACHABLE|Error|Inactive|NOT_HEALTHY|SUSPENDED)', 'i') THEN 'warn'
               WHEN regexp_matches(value, '(HEALTHY|Active|SYNCHRONIZED|ONLINE|CONNECTED)', 'i') THEN 'good' END AS label
FROM cells
