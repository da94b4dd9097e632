-- Autogrowth and maximum-size labels of each database's log file.
WITH
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_server, database_id ORDER BY observed_at DESC) AS rn
    FROM database_states) WHERE rn = 1
),
labelled AS (
  SELECT *,
    CASE WHEN log_is_percent_growth THEN CAST(log_growth AS VARCHAR) || '%'
         WHEN log_growth = 0 THEN 'DISABLED!'
         ELSE CAST(CAST(log_growth AS BIGINT) * 8 // 1024 AS VARCHAR) || ' MB' END AS autogrowth,
    CASE WHEN log_max_size = -1 THEN 'Unlimited'
         WHEN log_max_size = 268435456 THEN '2 TB'
         ELSE CAST(CAST(log_max_size AS BIGINT) * 8 // 1024 AS VARCHAR) || ' MB' END AS max_size
  FROM latest
)
SELECT source_server, database_id, name AS database_name, autogrowth, max_size FROM labelled
