-- Current prior state: the last entry per id.
WITH
current_state AS (
  SELECT space_key, id, arg_max(position, position) AS position, arg_max(title, position) AS title,
         arg_max(version, position) AS version, arg_max(output_path, position) AS output_path,
         arg_max(folder, position) AS folder, arg_max(format, position) AS format,
         arg_max(attachments_path, position) AS attachments_path
  FROM export_manifest WHERE (id IS NOT NULL AND regexp_matches(id, '[^\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'))
  GROUP BY space_key, id
)
SELECT space_key, id, position, title, version, output_path, folder, format, attachments_path FROM current_state
