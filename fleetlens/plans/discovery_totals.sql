-- New ids per listing and the unique total per space.
WITH
merged_raw AS (
  SELECT space_key, id,
         arg_min({'title': title, 'version': version, 'ancestors': ancestors},
                 (source_rank, position)) AS w,
         min(source_rank) AS winning_source
  FROM page_listings WHERE (id IS NOT NULL AND regexp_matches(id, '[^\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'))
  GROUP BY space_key, id
),
merged AS (
  SELECT space_key, id, w.title AS title, w.version AS version, w.ancestors AS ancestors, winning_source
  FROM merged_raw
)
SELECT space_key, count(*) FILTER (WHERE winning_source = 1) AS content_new,
  count(*) FILTER (WHERE winning_source = 2) AS search_new,
  count(*) FILTER (WHERE winning_source = 3) AS descendants_new,
  count(*) FILTER (WHERE winning_source = 4) AS home_new, count(*) AS unique_total
FROM merged GROUP BY space_key
