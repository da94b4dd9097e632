-- Longest runs of consecutive snapshots in which a database was not online.
WITH
seen AS (
  SELECT source_server, database_id, observed_at, bool_or(state <> 0) AS down, max(name) AS name
  FROM database_states GROUP BY ALL
),
numbered AS (
  SELECT *, count(*) FILTER (NOT down) OVER w AS run, lead(observed_at) OVER w AS following
  FROM seen WINDOW w AS (PARTITION BY source_server, database_id ORDER BY observed_at)
),
runs AS (
  SELECT source_server, database_id, run, arg_max(name, observed_at) AS database_name,
         min(observed_at) AS started_at, max(observed_at) AS last_down_at,
         max(following) AS latest_following, count(following) AS followed, count(*) AS snapshots
  FROM numbered WHERE down GROUP BY source_server, database_id, run
)
SELECT source_server, database_id, database_name, started_at, last_down_at,
       CASE WHEN followed = snapshots THEN latest_following END AS ended_at, snapshots,
       (SELECT list_sort(list(DISTINCT d.state_desc)) FROM database_states d
        WHERE d.source_server = runs.source_server AND d.database_id = runs.database_id AND d.state <> 0
          AND d.observed_at BETWEEN runs.started_at AND runs.last_down_at) AS states
FROM runs
