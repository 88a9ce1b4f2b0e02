-- Valid count-matrix rows: trimmed line split at every non-word character (empty pieces at the
-- end dropped), every piece ASCII digits, the file's most frequent width; doc_id in line order.
WITH src AS (SELECT DISTINCT path, line_no, line FROM count_lines),
split AS (
  SELECT path, line_no, line,
         regexp_split_to_array(
           regexp_replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                          '[^A-Za-z0-9_]+$', ''),
           '[^A-Za-z0-9_]') AS pieces
  FROM src
),
parsed AS (
  SELECT path, line_no, len(pieces) AS n_fields,
         list_transform(pieces, lambda p: CAST(p AS DOUBLE)) AS counts
  FROM split
  WHERE line IS NOT NULL
    AND len(list_filter(pieces, lambda p: NOT regexp_full_match(p, '[0-9]+'))) = 0
),
widths AS (
  SELECT path, n_fields AS width FROM (
    SELECT path, n_fields, row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, n_fields) AS r
    FROM parsed GROUP BY path, n_fields
  ) WHERE r = 1
),
valid AS (
  SELECT p.* FROM parsed p JOIN widths w ON p.path = w.path WHERE p.n_fields = w.width
)
SELECT path, line_no, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS doc_id, counts
FROM valid
