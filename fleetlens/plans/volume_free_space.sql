-- Free GB per server over distinct (volume, rounded GB) pairs of latest rows.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_server, database_id ORDER BY observed_at DESC) AS rn
    FROM database_states) WHERE rn = 1
),
pairs AS (
  SELECT DISTINCT source_server, volume_mount_point,
         (volume_available_bytes * 100 + 536870912) // 1073741824 AS gb_c
  FROM latest
)
SELECT source_server, CAST(CAST(sum(gb_c) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS free_space_gb
FROM pairs GROUP BY source_server
