-- Settings whose value differs from the previous probe that gives them.
WITH
entries AS (
  SELECT lower(trim(roster_name, ' 	
')) AS server_key, snapshot_at, unnest(settings) AS s
  FROM server_probes WHERE trim(roster_name, ' 	
') <> ''
),
given AS (
  SELECT server_key, snapshot_at, s.name AS setting, max(s.value_in_use) AS new_value
  FROM entries WHERE s.name IS NOT NULL AND s.value_in_use IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT *, lag(new_value) OVER w AS old_value, lag(snapshot_at) OVER w AS previous_at
  FROM given WINDOW w AS (PARTITION BY server_key, setting ORDER BY snapshot_at)
)
SELECT server_key, snapshot_at, setting, old_value, new_value, previous_at
FROM compared WHERE old_value <> new_value
