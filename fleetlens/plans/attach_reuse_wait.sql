-- Reuse-wait reason of the latest database snapshot at or before each sample.
WITH
per_sample AS (
  SELECT source_server, rtrim(instance_name) AS database_name, sample_ts,
         max(CASE WHEN rtrim(counter_name) = 'Log File(s) Size (KB)' THEN cntr_value END) AS size_kb,
         max(CASE WHEN rtrim(counter_name) = 'Log File(s) Used Size (KB)' THEN cntr_value END) AS used_kb
  FROM log_counters
  WHERE rtrim(counter_name) IN ('Log File(s) Size (KB)', 'Log File(s) Used Size (KB)')
  GROUP BY ALL
),
carried AS (
  SELECT source_server, database_name, sample_ts,
    last_value(size_kb IGNORE NULLS) OVER w AS size_kb,
    last_value(used_kb IGNORE NULLS) OVER w AS used_kb
  FROM per_sample
  WINDOW w AS (PARTITION BY source_server, database_name ORDER BY sample_ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pivoted AS (
  -- KB to MB, half up, in integer hundredths: (kb * 100 + 512) // 1024.
  SELECT source_server, database_name, sample_ts,
    CAST(((size_kb * 100 + 512) // 1024) AS DECIMAL(18,0)) / 100 AS size_raw,
    CAST(((used_kb * 100 + 512) // 1024) AS DECIMAL(18,0)) / 100 AS used_raw,
    (size_kb * 100 + 512) // 1024 AS size_c,
    (used_kb * 100 + 512) // 1024 AS used_c
  FROM carried
),
util AS (
  SELECT source_server, database_name, sample_ts,
    CAST(size_raw AS DECIMAL(18,2)) AS size_mb, CAST(used_raw AS DECIMAL(18,2)) AS used_mb,
    size_c, used_c,
    CASE WHEN size_c > 0 THEN CAST(((used_c * 10000 * 2 + size_c) // (2 * size_c)) AS DECIMAL(18,0)) / 100
         ELSE 0 END AS pct_raw
  FROM pivoted
),
util2 AS (
  SELECT *, CAST(pct_raw AS DECIMAL(5,2)) AS pct_used FROM util
),
growth AS (
  SELECT *,
    used_c - lag(used_c, 1, 0) OVER (PARTITION BY source_server, database_name ORDER BY sample_ts) AS delta_c,
    row_number() OVER (PARTITION BY source_server, database_name ORDER BY sample_ts) AS rn
  FROM util2
),
growth2 AS (
  SELECT *, CAST(CAST(delta_c AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2)) AS delta_mb,
    -- rate = delta * 2 per minute at the 30 s interval: exact in hundredths.
    CAST(CAST(delta_c * 2 AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2)) AS rate_mb_min
  FROM growth
),
with_wait AS (
  SELECT g.*,
    (SELECT s.log_reuse_wait_desc FROM database_states s
     WHERE s.source_server = g.source_server AND s.name = g.database_name
       AND s.observed_at <= g.sample_ts
     ORDER BY s.observed_at DESC LIMIT 1) AS log_reuse_wait_desc
  FROM growth2 g
)
SELECT source_server, database_name, sample_ts, log_reuse_wait_desc FROM with_wait
