-- Servers to inventory, de-duplicated ignoring case.
WITH
roster AS (
  SELECT lower(regexp_replace(roster_name, '^\s+|\s+$', '', 'g')) AS server_key,
         min(regexp_replace(roster_name, '^\s+|\s+$', '', 'g')) AS server_name
  FROM server_probes WHERE regexp_matches(roster_name, '\S')
  GROUP BY 1
)
SELECT server_key, server_name FROM roster ORDER BY server_key
