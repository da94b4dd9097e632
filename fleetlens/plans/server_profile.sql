-- One descriptive row per answering probe, with counts and free space as of the probe.
WITH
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
)
SELECT p.roster_name, p.snapshot_at, p.server_name, p.product_version, p.edition,
  CASE WHEN "collation" LIKE '%\_CS\_%' ESCAPE '\' THEN 'Case-Sensitive'
       WHEN "collation" LIKE '%\_CI\_%' ESCAPE '\' THEN 'Case-Insensitive' ELSE 'Unknown' END AS case_sensitivity,
  COALESCE(p.is_fulltext_installed, 0) AS is_fulltext_installed, p.local_tcp_port AS sql_port,
  p.cpu_count, p.windows_release AS operating_system,
  CAST(CAST((p.total_physical_memory_kb * 100 + 524288) // 1048576 AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS total_memory_gb,
  CAST(CAST((p.available_physical_memory_kb * 100 + 524288) // 1048576 AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS available_memory_gb,
  CASE WHEN (list_filter(settings, lambda s: s.name = 'min server memory (MB)'))[1].value_in_use = 0
            AND (list_filter(settings, lambda s: s.name = 'max server memory (MB)'))[1].value_in_use >= 2147483647
       THEN 'Dynamic/Default' ELSE 'Configured' END AS memory_allocation_type,
  COALESCE(f.total_databases, 0) AS total_databases, v.free_space_gb
FROM server_probes p
LEFT JOIN facts f ON f.server_key = lower(trim(p.roster_name)) AND f.snapshot_at = p.snapshot_at
LEFT JOIN free v ON v.server_key = lower(trim(p.roster_name)) AND v.snapshot_at = p.snapshot_at
WHERE (server_name IS NOT NULL OR product_version IS NOT NULL OR product_level IS NOT NULL OR edition IS NOT NULL
     OR engine_edition IS NOT NULL OR "collation" IS NOT NULL OR is_clustered IS NOT NULL OR is_hadr_enabled IS NOT NULL
     OR is_fulltext_installed IS NOT NULL OR local_tcp_port IS NOT NULL OR cpu_count IS NOT NULL
     OR socket_count IS NOT NULL OR windows_release IS NOT NULL OR total_physical_memory_kb IS NOT NULL
     OR available_physical_memory_kb IS NOT NULL OR settings IS NOT NULL)
