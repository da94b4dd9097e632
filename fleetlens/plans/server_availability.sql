-- How often each listed server answered its probe.
WITH
roster AS (
  SELECT lower(regexp_replace(roster_name, '^\s+|\s+$', '', 'g')) AS server_key,
         min(regexp_replace(roster_name, '^\s+|\s+$', '', 'g')) AS server_name
  FROM server_probes WHERE regexp_matches(roster_name, '\S')
  GROUP BY 1
),
per_time AS (
  SELECT lower(regexp_replace(roster_name, '^\s+|\s+$', '', 'g')) AS server_key, snapshot_at,
         bool_or((server_name IS NOT NULL OR product_version IS NOT NULL OR product_level IS NOT NULL OR edition IS NOT NULL
     OR engine_edition IS NOT NULL OR "collation" IS NOT NULL OR is_clustered IS NOT NULL OR is_hadr_enabled IS NOT NULL
     OR is_fulltext_installed IS NOT NULL OR local_tcp_port IS NOT NULL OR cpu_count IS NOT NULL
     OR socket_count IS NOT NULL OR windows_release IS NOT NULL OR total_physical_memory_kb IS NOT NULL
     OR available_physical_memory_kb IS NOT NULL OR settings IS NOT NULL)) AS up
  FROM server_probes GROUP BY ALL
)
SELECT r.server_key, count(p.snapshot_at) AS snapshots, count(*) FILTER (WHERE p.up) AS answered,
       max(p.snapshot_at) FILTER (WHERE p.up) AS last_answered,
       count(*) FILTER (WHERE p.up) = 0 AS never_answered
FROM roster r LEFT JOIN per_time p ON p.server_key = r.server_key
GROUP BY r.server_key
