-- Inventory per listed server and probe snapshot; unreachable servers marked.
WITH
roster AS (
  SELECT lower(regexp_replace(roster_name, '^\s+|\s+$', '', 'g')) AS server_key,
         min(regexp_replace(roster_name, '^\s+|\s+$', '', 'g')) AS server_name
  FROM server_probes WHERE regexp_matches(roster_name, '\S')
  GROUP BY 1
),
probe_times AS (
  SELECT DISTINCT lower(trim(roster_name)) AS server_key, snapshot_at FROM server_probes
),
states_then AS (
  SELECT t.server_key, t.snapshot_at, s.database_id,
         arg_max(s.volume_mount_point, s.observed_at) AS volume_mount_point,
         arg_max(s.volume_available_bytes, s.observed_at) AS volume_available_bytes,
         arg_max(s.is_cdc_enabled, s.observed_at) AS is_cdc_enabled
  FROM probe_times t
  JOIN database_states s ON lower(trim(s.source_server)) = t.server_key AND s.observed_at <= t.snapshot_at
  GROUP BY ALL
),
facts AS (
  SELECT server_key, snapshot_at, count(*) AS total_databases,
         count(*) FILTER (WHERE database_id > 4) AS user_databases,
         count(*) FILTER (WHERE database_id <= 4) AS system_databases,
         bool_or(is_cdc_enabled = 1) AS has_cdc
  FROM states_then GROUP BY ALL
),
free AS (
  SELECT server_key, snapshot_at, CAST(CAST(sum(gb_c) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS free_space_gb
  FROM (SELECT DISTINCT server_key, snapshot_at, volume_mount_point,
               (volume_available_bytes * 100 + 536870912) // 1073741824 AS gb_c FROM states_then)
  GROUP BY ALL
),
probes AS (
  SELECT lower(regexp_replace(roster_name, '^\s+|\s+$', '', 'g')) AS server_key, *,
         (server_name IS NOT NULL OR product_version IS NOT NULL OR product_level IS NOT NULL OR edition IS NOT NULL
     OR engine_edition IS NOT NULL OR "collation" IS NOT NULL OR is_clustered IS NOT NULL OR is_hadr_enabled IS NOT NULL
     OR is_fulltext_installed IS NOT NULL OR local_tcp_port IS NOT NULL OR cpu_count IS NOT NULL
     OR socket_count IS NOT NULL OR windows_release IS NOT NULL OR total_physical_memory_kb IS NOT NULL
     OR available_physical_memory_kb IS NOT NULL OR settings IS NOT NULL) AS answered
  FROM server_probes
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY server_key, snapshot_at ORDER BY answered DESC) AS rn
    FROM probes WHERE server_key IN (SELECT server_key FROM roster)) WHERE rn = 1
)
SELECT b.server_key, b.snapshot_at,
  CASE WHEN answered THEN server_name ELSE 'N/A' END AS server_name,
  CASE WHEN answered THEN product_version ELSE 'UNREACHABLE' END AS product_version,
  CASE WHEN answered THEN product_level ELSE 'N/A' END AS product_level,
  CASE WHEN answered THEN edition ELSE 'N/A' END AS edition,
  CASE WHEN answered THEN engine_edition END AS engine_edition,
  CASE WHEN answered THEN is_clustered END AS is_clustered,
  CASE WHEN answered THEN is_hadr_enabled END AS is_hadr_enabled,
  CASE WHEN answered THEN "collation" ELSE 'N/A' END AS "collation",
  CASE WHEN answered THEN CASE WHEN "collation" LIKE '%\_CS\_%' ESCAPE '\' THEN 'Case-Sensitive'
       WHEN "collation" LIKE '%\_CI\_%' ESCAPE '\' THEN 'Case-Insensitive' ELSE 'Unknown' END ELSE 'N/A' END AS case_sensitivity,
  CASE WHEN answered THEN COALESCE(is_fulltext_installed, 0) END AS is_fulltext_installed,
  CASE WHEN answered THEN local_tcp_port END AS sql_port,
  CASE WHEN answered THEN cpu_count END AS cpu_count,
  CASE WHEN answered THEN socket_count END AS socket_count,
  CASE WHEN answered THEN windows_release ELSE 'N/A' END AS operating_system,
  CASE WHEN answered THEN CAST(CAST((total_physical_memory_kb * 100 + 524288) // 1048576 AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END AS total_memory_gb,
  CASE WHEN answered THEN CAST(CAST((available_physical_memory_kb * 100 + 524288) // 1048576 AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END AS available_memory_gb,
  CASE WHEN answered THEN CASE WHEN (list_filter(settings, lambda s: s.name = 'min server memory (MB)'))[1].value_in_use = 0
            AND (list_filter(settings, lambda s: s.name = 'max server memory (MB)'))[1].value_in_use >= 2147483647
       THEN 'Dynamic/Default' ELSE 'Configured' END ELSE 'N/A' END AS memory_allocation_type,
  CASE WHEN answered THEN COALESCE(f.total_databases, 0) END AS total_databases,
  CASE WHEN answered THEN COALESCE(f.user_databases, 0) END AS user_databases,
  CASE WHEN answered THEN COALESCE(f.system_databases, 0) END AS system_databases,
  CASE WHEN answered THEN v.free_space_gb END AS free_space_gb,
  COALESCE(answered AND f.has_cdc, false) AS has_cdc
FROM best b
LEFT JOIN facts f ON f.server_key = b.server_key AND f.snapshot_at = b.snapshot_at
LEFT JOIN free v ON v.server_key = b.server_key AND v.snapshot_at = b.snapshot_at
