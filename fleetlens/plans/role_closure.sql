-- Every membership path from a member to each role it reaches.
WITH RECURSIVE
names AS (
  SELECT source_server, database_name, principal_id, min(name) AS name
  FROM db_principals GROUP BY source_server, database_name, principal_id
),
edges AS (
  SELECT m.source_server, m.database_name, m.member_principal_id, m.role_principal_id, n.name AS role_name
  FROM role_members m
  LEFT JOIN names n ON n.source_server = m.source_server AND n.database_name = m.database_name
                   AND n.principal_id = m.role_principal_id
),
closure AS (
  SELECT source_server, database_name, member_principal_id, role_principal_id,
         role_name AS role_path, 1 AS lvl
  FROM edges
  UNION ALL
  SELECT c.source_server, c.database_name, c.member_principal_id, e.role_principal_id,
         c.role_path || ' -> ' || e.role_name, c.lvl + 1
  FROM closure c
  JOIN edges e ON e.source_server = c.source_server AND e.database_name = c.database_name
              AND e.member_principal_id = c.role_principal_id
  WHERE c.lvl < 101
)
SELECT source_server, database_name, member_principal_id, role_principal_id, role_path, lvl
FROM closure
