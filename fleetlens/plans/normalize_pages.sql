-- Placeholder titles and integer versions.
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
),
numbered AS (
  SELECT *, NOT (title IS NOT NULL AND regexp_matches(title, '[^\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')) AS blank,
         row_number() OVER (PARTITION BY space_key, NOT (title IS NOT NULL AND regexp_matches(title, '[^\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'))
                            ORDER BY title ASC NULLS FIRST, id) AS n
  FROM merged
),
normalized AS (
  SELECT space_key, id,
         CASE WHEN blank THEN 'Untitled-' || n ELSE title END AS title,
         COALESCE(CASE WHEN regexp_matches(version.number, '^\s*[+-]?[0-9]+\s*$')
                       THEN TRY_CAST(trim(version.number) AS INTEGER) END, 0) AS version,
         ancestors
  FROM numbered
)
SELECT space_key, id, title, version, ancestors FROM normalized
