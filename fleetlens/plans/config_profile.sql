-- Named settings per answering probe.
WITH cfg AS (
  SELECT roster_name, snapshot_at,
  (list_filter(settings, lambda s: s.name = 'Agent XPs'))[1].value_in_use AS agent_xps,
  (list_filter(settings, lambda s: s.name = 'Database Mail XPs'))[1].value_in_use AS database_mail,
  (list_filter(settings, lambda s: s.name = 'clr enabled'))[1].value_in_use AS clr_enabled,
  (list_filter(settings, lambda s: s.name = 'remote access'))[1].value_in_use AS remote_access,
  (list_filter(settings, lambda s: s.name = 'xp_cmdshell'))[1].value_in_use AS xp_cmdshell,
  (list_filter(settings, lambda s: s.name = 'min server memory (MB)'))[1].value_in_use AS min_memory_mb,
  (list_filter(settings, lambda s: s.name = 'max server memory (MB)'))[1].value_in_use AS max_memory_mb
  FROM server_probes WHERE (server_name IS NOT NULL OR product_version IS NOT NULL OR product_level IS NOT NULL OR edition IS NOT NULL
     OR engine_edition IS NOT NULL OR "collation" IS NOT NULL OR is_clustered IS NOT NULL OR is_hadr_enabled IS NOT NULL
     OR is_fulltext_installed IS NOT NULL OR local_tcp_port IS NOT NULL OR cpu_count IS NOT NULL
     OR socket_count IS NOT NULL OR windows_release IS NOT NULL OR total_physical_memory_kb IS NOT NULL
     OR available_physical_memory_kb IS NOT NULL OR settings IS NOT NULL)
)
SELECT *, CASE WHEN min_memory_mb = 0 AND max_memory_mb >= 2147483647 THEN 'Dynamic/Default'
               ELSE 'Configured' END AS memory_allocation_type
FROM cfg
