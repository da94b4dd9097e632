-- Output path of every page within 235 characters.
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
),
homes AS (
  SELECT space_key, list(DISTINCT id) AS home_ids FROM page_listings WHERE source_rank = 4 GROUP BY space_key
),
folders AS (
  SELECT n.*,
    'export/' || n.space_key || COALESCE(NULLIF(array_to_string(list_transform(
        list_filter(n.ancestors, lambda a: (a.id IS NOT NULL AND regexp_matches(a.id, '[^\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'))
                                      AND NOT list_contains(COALESCE(h.home_ids, []::VARCHAR[]), a.id)),
        lambda a: '/' || CASE WHEN length(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(a.title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')) > 60 THEN regexp_replace(left(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(a.title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled'), 51), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') || '-' || left(md5(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(a.title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')), 8) ELSE COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(a.title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled') END), ''), ''), '') AS folder
  FROM normalized n LEFT JOIN homes h ON h.space_key = n.space_key
),
paths AS (
  SELECT *, COALESCE(CASE WHEN length(folder || '/' || CASE WHEN length(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')) > 60 THEN regexp_replace(left(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled'), 51), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') || '-' || left(md5(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')), 8) ELSE COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled') END || '-' || id || '.doc') <= 235 THEN folder || '/' || CASE WHEN length(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')) > 60 THEN regexp_replace(left(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled'), 51), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') || '-' || left(md5(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')), 8) ELSE COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled') END || '-' || id || '.doc' END, CASE WHEN length(folder || '/' || CASE WHEN length(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')) > 40 THEN regexp_replace(left(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled'), 31), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') || '-' || left(md5(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')), 8) ELSE COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled') END || '-' || id || '.doc') <= 235 THEN folder || '/' || CASE WHEN length(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')) > 40 THEN regexp_replace(left(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled'), 31), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') || '-' || left(md5(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')), 8) ELSE COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled') END || '-' || id || '.doc' END, CASE WHEN length(folder || '/' || CASE WHEN length(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')) > 20 THEN regexp_replace(left(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled'), 16), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') || '-' || left(md5(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')), 8) ELSE COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled') END || '-' || id || '.doc') <= 235 THEN folder || '/' || CASE WHEN length(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')) > 20 THEN regexp_replace(left(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled'), 16), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') || '-' || left(md5(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')), 8) ELSE COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled') END || '-' || id || '.doc' END, CASE WHEN length(folder || '/' || CASE WHEN length(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')) > 8 THEN regexp_replace(left(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled'), 16), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') || '-' || left(md5(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')), 8) ELSE COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled') END || '-' || id || '.doc') <= 235 THEN folder || '/' || CASE WHEN length(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')) > 8 THEN regexp_replace(left(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled'), 16), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') || '-' || left(md5(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled')), 8) ELSE COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(title, '["<>|:*?\\/\x00-\x1f]', '_', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'untitled') END || '-' || id || '.doc' END, folder || '/' || id || '.doc') AS output_path FROM folders
)
SELECT space_key, id, output_path FROM paths
