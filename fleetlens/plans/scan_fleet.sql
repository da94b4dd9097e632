-- Database snapshots of listed servers.
WITH
roster AS (
  SELECT lower(regexp_replace(roster_name, '^\s+|\s+$', '', 'g')) AS server_key,
         min(regexp_replace(roster_name, '^\s+|\s+$', '', 'g')) AS server_name
  FROM server_probes WHERE regexp_matches(roster_name, '\S')
  GROUP BY 1
)
SELECT source_server, database_id, name, observed_at, state, state_desc
FROM database_states
WHERE lower(trim(source_server)) IN (SELECT server_key FROM roster)
