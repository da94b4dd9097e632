-- Databases ever observed per server.
SELECT source_server, count(DISTINCT database_id) AS total_databases,
       count(DISTINCT database_id) FILTER (WHERE database_id > 4) AS user_databases,
       count(DISTINCT database_id) FILTER (WHERE database_id <= 4) AS system_databases
FROM database_states GROUP BY source_server
