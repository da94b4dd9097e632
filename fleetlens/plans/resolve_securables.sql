-- Every permission row with the name of its target.
SELECT p.source_server, p.database_name, p.class_desc, p.major_id, p.minor_id,
       p.grantee_principal_id, p.permission_name, p.state_desc,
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
