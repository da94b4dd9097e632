-- Write-capable grants held by every audited database user: direct, through
-- nested roles, and implied by db_owner / db_datawriter membership.
WITH RECURSIVE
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
edges AS (
  SELECT DISTINCT source_server, database_name, member_principal_id, role_principal_id
  FROM role_members
),
reach AS (
  SELECT source_server, database_name, member_principal_id, role_principal_id, 1 AS lvl FROM edges
  UNION
  SELECT r.source_server, r.database_name, r.member_principal_id, e.role_principal_id, r.lvl + 1
  FROM reach r
  JOIN edges e ON e.source_server = r.source_server AND e.database_name = r.database_name
              AND e.member_principal_id = r.role_principal_id
  WHERE r.lvl < 101
),
user_roles AS (
  SELECT DISTINCT u.*, r.role_principal_id,
         (SELECT min(n.name) FROM db_principals n
          WHERE n.source_server = r.source_server AND n.database_name = r.database_name
            AND n.principal_id = r.role_principal_id) AS via_role
  FROM users u
  JOIN reach r ON r.source_server = u.source_server AND r.database_name = u.database_name
              AND r.member_principal_id = u.principal_id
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
),
role AS (
  SELECT u.source_server, u.database_name, u.database_user, u.database_user_type,
         u.authentication_type_desc, u.server_login, u.server_login_type,
         'ROLE GRANT' AS grant_source, u.via_role, g.permission_name,
         g.class_desc AS securable_class, g.securable_name, g.state_desc
  FROM user_roles u JOIN grants g ON g.source_server = u.source_server AND g.database_name = u.database_name
                                  AND g.grantee_principal_id = u.role_principal_id
),
fixed AS (
  SELECT u.source_server, u.database_name, u.database_user, u.database_user_type,
         u.authentication_type_desc, u.server_login, u.server_login_type,
         'FIXED ROLE' AS grant_source, u.via_role, 'INSERT/UPDATE/DELETE' AS permission_name,
         'DATABASE_ROLE' AS securable_class,
         CASE WHEN u.via_role = 'db_owner' THEN u.database_name ELSE 'All user tables' END AS securable_name,
         'GRANT' AS state_desc
  FROM user_roles u WHERE u.via_role IN ('db_owner', 'db_datawriter')
),
report AS (
  SELECT * FROM direct UNION SELECT * FROM role UNION SELECT * FROM fixed
)
SELECT * FROM report
ORDER BY source_server, database_name, database_user, grant_source, via_role NULLS FIRST,
         permission_name, securable_class, securable_name
