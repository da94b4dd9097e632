-- Login attempts, failures and client addresses per principal and UTC day.
WITH
well AS (
  SELECT * FROM login_events
  WHERE event_data LIKE '<event %</event>'
),
raw_fields AS (
  SELECT source_server, file_name, file_offset, timestamp_utc, event_data,
    regexp_extract(event_data, '^<event name="([^"]*)"', 1) AS event_name,
    CAST(regexp_extract(event_data, '^<event [^>]*timestamp="([^"]*)"', 1) AS TIMESTAMPTZ) AS event_time_utc,
    CASE WHEN regexp_matches(event_data, '<action name="database_name"[^>]*><value>')
         THEN regexp_extract(event_data, '<action name="database_name"[^>]*><value>([^<]*)</value>', 1) END AS db_raw,
    CASE WHEN regexp_matches(event_data, '<action name="server_principal_name"[^>]*><value>')
         THEN regexp_extract(event_data, '<action name="server_principal_name"[^>]*><value>([^<]*)</value>', 1) END AS principal_raw,
    CASE WHEN regexp_matches(event_data, '<action name="client_app_name"[^>]*><value>')
         THEN regexp_extract(event_data, '<action name="client_app_name"[^>]*><value>([^<]*)</value>', 1) END AS app_raw,
    CASE WHEN regexp_matches(event_data, '<action name="client_hostname"[^>]*><value>')
         THEN regexp_extract(event_data, '<action name="client_hostname"[^>]*><value>([^<]*)</value>', 1) END AS host_raw,
    CASE WHEN regexp_matches(event_data, '<action name="session_id"[^>]*><value>')
         THEN regexp_extract(event_data, '<action name="session_id"[^>]*><value>([^<]*)</value>', 1) END AS session_raw,
    CASE WHEN regexp_matches(event_data, '<data name="client_ip"[^>]*><value>')
         THEN regexp_extract(event_data, '<data name="client_ip"[^>]*><value>([^<]*)</value>', 1) END AS ip_raw,
    CASE WHEN regexp_matches(event_data, '<data name="success"[^>]*><value>')
         THEN regexp_extract(event_data, '<data name="success"[^>]*><value>([^<]*)</value>', 1) END AS success_enc
  FROM well
),
shred AS (
  SELECT source_server, file_name, file_offset, timestamp_utc, event_data, event_time_utc, event_name,
    replace(replace(replace(replace(replace(db_raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS database_name,
    replace(replace(replace(replace(replace(principal_raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS server_principal_name,
    replace(replace(replace(replace(replace(app_raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS client_app_name,
    replace(replace(replace(replace(replace(host_raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS client_hostname,
    replace(replace(replace(replace(replace(ip_raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS client_ip_address,
    TRY_CAST(session_raw AS INTEGER) AS session_id,
    replace(replace(replace(replace(replace(success_enc, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS success_raw
  FROM raw_fields
),
outcomes AS (
  SELECT *,
    CASE WHEN event_name <> 'login' OR success_raw IS NULL THEN NULL
         WHEN lower(trim(left(success_raw, 5))) = 'true' THEN true
         WHEN lower(trim(left(success_raw, 5))) = 'false' THEN false
         WHEN trim(left(success_raw, 5)) = '' THEN false
         WHEN regexp_matches(trim(left(success_raw, 5)), '^[+-]?[0-9]+$') THEN CAST(trim(left(success_raw, 5)) AS BIGINT) <> 0
         ELSE NULL END AS is_success
  FROM shred
),
uniq AS (SELECT DISTINCT * FROM outcomes WHERE event_name = 'login')
SELECT source_server, server_principal_name, CAST(timezone('UTC', event_time_utc) AS DATE) AS day,
       count(*) AS attempts,
       count(*) FILTER (WHERE is_success = false) AS failures,
       count(*) FILTER (WHERE is_success IS NULL) AS unknown,
       count(DISTINCT client_ip_address) AS distinct_ips
FROM uniq
GROUP BY ALL
