-- Per replicated database and day: samples, those without a usable secondary,
-- those with a synchronized one, and the greatest loss of log in KB.
WITH
members AS (
  SELECT DISTINCT m.source_server, m.id AS replica_id, g.id AS group_id, g.name AS group_name,
         COALESCE(lower(m.replica_server_name) <> lower(g.primary_replica), true) AS secondary
  FROM server_catalogs m
  JOIN server_catalogs g ON g.source_server = m.source_server AND g.id = m.group_id AND g.catalog = 'ag_groups'
  WHERE m.catalog = 'ag_members'
),
moments AS (
  SELECT source_server, group_id, group_name, database_name, observed_at,
         min(log_send_queue_size) FILTER (secondary AND NOT is_suspended) AS loss,
         count(*) FILTER (secondary AND NOT is_suspended AND log_send_queue_size IS NOT NULL
                          AND synchronization_state_desc = 'SYNCHRONIZED') AS synced
  FROM ag_database_samples JOIN members USING (source_server, replica_id)
  GROUP BY ALL
)
SELECT source_server, group_id, group_name, database_name, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS moments, count(*) FILTER (loss IS NULL) AS unprotected,
       count(*) FILTER (synced > 0) AS lossless, max(loss) AS worst_loss_kb
FROM moments
GROUP BY ALL
