-- Copy-source key validation in one row.
WITH exact AS (
  SELECT ticket, io_type, seq, count(*) AS n FROM copy_source GROUP BY ALL
),
folded AS (
  SELECT lower(ticket) AS t, lower(io_type) AS i, seq, sum(n) AS rows_, count(*) AS variants
  FROM exact WHERE ticket IS NOT NULL AND io_type IS NOT NULL AND seq IS NOT NULL
  GROUP BY ALL
)
SELECT (SELECT count(*) FROM copy_source) AS total_rows,
       (SELECT count(*) FROM copy_source WHERE ticket IS NULL OR io_type IS NULL OR seq IS NULL) AS null_keys,
       (SELECT COALESCE(sum(n - 1), 0) FROM exact) AS duplicate_keys,
       (SELECT COALESCE(sum(rows_) FILTER (WHERE variants > 1), 0) FROM folded) AS case_variant_keys,
       (SELECT count(*) FROM copy_source WHERE ticket IS NULL OR io_type IS NULL OR seq IS NULL) = 0
         AND (SELECT COALESCE(sum(n - 1), 0) FROM exact) = 0 AS ok
