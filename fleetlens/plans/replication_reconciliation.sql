-- Publications, articles and subscriptions of publishers and distributors,
-- merged by name, with the side that knows them.
WITH
c AS (SELECT DISTINCT ON (source_server, catalog, id) *, source_server AS s, database_name AS d FROM server_catalogs),
server_names AS (SELECT s, id, name FROM c WHERE catalog = 'linked_servers'),
pp AS (SELECT * FROM c WHERE catalog = 'pub_publications'),
pa AS (SELECT a.s, a.d, a.id, a.name AS article, p.name AS publication
       FROM c a JOIN pp p ON p.s = a.s AND p.d = a.d AND p.id = a.pubid WHERE a.catalog = 'pub_articles'),
dp AS (SELECT p.s, p.d, p.id, COALESCE(n.name, CAST(p.publisher_id AS VARCHAR)) AS publisher, p.publisher_db, p.publication
       FROM c p LEFT JOIN server_names n ON n.s = p.s AND n.id = p.publisher_id WHERE p.catalog = 'dist_publications'),
da AS (SELECT p.s, p.d, p.id, COALESCE(n.name, CAST(p.publisher_id AS VARCHAR)) AS publisher, p.publisher_db, p.publication
       FROM c p LEFT JOIN server_names n ON n.s = p.s AND n.id = p.publisher_id WHERE p.catalog = 'dist_agents'),
entries AS (
  SELECT 'publication' AS kind, s AS publisher, d AS publisher_db, name AS publication, NULL AS article,
         NULL AS subscriber, NULL AS subscriber_db, NULL AS status, true AS pub FROM pp
  UNION ALL SELECT 'article', s, d, publication, article, NULL, NULL, NULL, true FROM pa
  UNION ALL
  SELECT 'subscription', x.s, x.d, pa.publication, NULL, x.srvname, x.dest_db, x.status, true
  FROM c x JOIN pa ON pa.s = x.s AND pa.d = x.d AND pa.id = x.artid
  WHERE x.catalog = 'pub_subscriptions' AND COALESCE(lower(x.srvname), '') NOT IN ('virtual', '(unknown)')
  UNION ALL SELECT 'publication', publisher, publisher_db, publication, NULL, NULL, NULL, NULL, false FROM dp
  UNION ALL
  SELECT 'article', dp.publisher, dp.publisher_db, dp.publication, x.article, NULL, NULL, NULL, false
  FROM c x JOIN dp ON dp.s = x.s AND dp.d = x.d AND dp.id = x.publication_id WHERE x.catalog = 'dist_articles'
  UNION ALL
  SELECT 'subscription', da.publisher, da.publisher_db, da.publication, NULL,
         COALESCE(n.name, CAST(x.subscriber_id AS VARCHAR)), x.subscriber_db, x.status, false
  FROM c x JOIN da ON da.s = x.s AND da.d = x.d AND da.id = x.agent_id
  LEFT JOIN server_names n ON n.s = x.s AND n.id = x.subscriber_id
  WHERE x.catalog = 'dist_subscriptions' AND x.subscriber_db IS NOT NULL
)
SELECT kind, lower(publisher) AS publisher, lower(publisher_db) AS publisher_db, lower(publication) AS publication,
       lower(article) AS article, lower(subscriber) AS subscriber, lower(subscriber_db) AS subscriber_db,
       bool_or(pub) AS at_publisher, bool_or(NOT pub) AS at_distributor,
       CASE WHEN kind = 'subscription' AND bool_or(pub) AND bool_or(NOT pub)
            THEN list_sort(list(DISTINCT COALESCE(status, -99)) FILTER (pub))
               = list_sort(list(DISTINCT COALESCE(status, -99)) FILTER (NOT pub)) END AS same_status
FROM entries
GROUP BY 1, 2, 3, 4, 5, 6, 7
