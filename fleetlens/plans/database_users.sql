-- Audited database users with the server login matching their sid.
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
)
SELECT source_server, database_name, principal_id, database_user, database_user_type,
       authentication_type_desc, server_login, server_login_type
FROM users
