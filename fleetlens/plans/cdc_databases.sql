-- Databases whose latest snapshot has change capture enabled.
SELECT source_server, database_id, name AS database_name, compatibility_level FROM (
  SELECT *, row_number() OVER (PARTITION BY source_server, database_id ORDER BY observed_at DESC) AS rn
  FROM database_states) WHERE rn = 1 AND is_cdc_enabled = 1
