-- Write-capable grants held by a database user itself.
WITH
users AS (
  SELECT p.source_server, p.database_name, p.principal_id, p.sid,
         p.name AS database_user, p.type_desc AS database_user_type,
         p.authentication_type_desc, l.name AS server_login, l.type_desc AS server_login_type
  FROM db_principals p
  LEFT JOIN (SELECT DISTINCT source_server, sid, name, type_desc FROM server_logins) l
    ON l.source_server = p.source_server AND l.sid = p.sid
  WHERE p.type IN ('S', 'U', 'G') AND p.principal_id > 4
    AND p.name NOT IN ('dbo', 'guest', 'INFORMATION_SCHEMA', 'sys')
),
grants AS (
  SELECT p.*,
    CASE p.class_desc
      WHEN 'DATABASE' THEN p.database_name
      WHEN 'SCHEMA' THEN (SELECT min(o.schema_name) FROM db_objects o
                          WHERE o.source_server = p.source_server AND o.database_name = p.database_name
                            AND o.schema_id = p.major_id)
      WHEN 'OBJECT_OR_COLUMN' THEN (SELECT min('[' || replace(o.schema_name, ']', ']]') || '].['
                                              || replace(o.name, ']', ']]') || ']')
                                    FROM db_objects o
                                    WHERE o.source_server = p.source_server AND o.database_name = p.database_name
                                      AND o.object_id = p.major_id)
      ELSE p.class_desc END AS securable_name
  FROM db_permissions p
  WHERE p.state IN ('G', 'W') AND p.permission_name IN ('INSERT', 'UPDATE', 'DELETE', 'CONTROL')
),
direct AS (
  SELECT u.source_server, u.database_name, u.database_user, u.database_user_type,
         u.authentication_type_desc, u.server_login, u.server_login_type,
         'DIRECT GRANT' AS grant_source, CAST(NULL AS VARCHAR) AS via_role, g.permission_name,
         g.class_desc AS securable_class, g.securable_name, g.state_desc
  FROM users u JOIN grants g ON g.source_server = u.source_server AND g.database_name = u.database_name
                             AND g.grantee_principal_id = u.principal_id
)
SELECT DISTINCT source_server, database_name, database_user, grant_source, via_role,
       permission_name, securable_class, securable_name, state_desc
FROM direct
