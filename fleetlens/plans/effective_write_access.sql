-- Users who can insert, update or delete in a table or view: granted to them,
-- to public or to a role they are in, and denied to none of these.
WITH RECURSIVE
users AS (
  SELECT DISTINCT source_server AS s, database_name AS d, principal_id, name AS database_user
  FROM db_principals
  WHERE type IN ('S', 'U', 'G') AND principal_id > 4
    AND name NOT IN ('dbo', 'guest', 'INFORMATION_SCHEMA', 'sys')
),
acts AS (
  SELECT s, d, principal_id, principal_id AS grantee FROM users
  UNION
  SELECT a.s, a.d, a.principal_id, m.role_principal_id
  FROM acts a JOIN role_members m
    ON m.source_server = a.s AND m.database_name = a.d AND m.member_principal_id = a.grantee
),
everyone AS (
  SELECT * FROM acts UNION SELECT s, d, principal_id, 0 FROM users
),
rights AS (
  SELECT source_server AS s, database_name AS d, grantee_principal_id AS grantee, class, major_id,
         permission_name AS p, state = 'D' AS denied
  FROM db_permissions
  WHERE permission_name IN ('INSERT', 'UPDATE', 'DELETE', 'CONTROL') AND state IN ('G', 'W', 'D')
    AND (class IN (0, 3) OR (class = 1 AND minor_id = 0))
  UNION
  SELECT source_server, database_name, principal_id, 0, 0, 'CONTROL', name = 'db_denydatawriter'
  FROM db_principals
  WHERE type = 'R' AND name IN ('db_owner', 'db_datawriter', 'db_denydatawriter')
),
held AS (
  SELECT DISTINCT e.s, e.d, e.principal_id, r.class, r.major_id, r.p, r.denied
  FROM everyone e JOIN rights r USING (s, d, grantee)
)
SELECT h.s AS source_server, h.d AS database_name, h.principal_id, u.database_user,
       o.object_id, o.schema_name, o.name AS object_name, w.permission_name
FROM held h
JOIN users u USING (s, d, principal_id)
JOIN (SELECT DISTINCT * FROM db_objects WHERE type IN ('U', 'V')) o
  ON o.source_server = h.s AND o.database_name = h.d
 AND (h.class = 0 OR (h.class = 1 AND h.major_id = o.object_id) OR (h.class = 3 AND h.major_id = o.schema_id))
JOIN (VALUES ('INSERT'), ('UPDATE'), ('DELETE')) w(permission_name) ON h.p IN (w.permission_name, 'CONTROL')
GROUP BY ALL
HAVING NOT bool_or(h.denied)
