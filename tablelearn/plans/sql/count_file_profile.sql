-- Per count-matrix file: lines, valid lines, rejected lines and width.
WITH src AS (SELECT DISTINCT path, line_no, line FROM count_lines),
split AS (
  SELECT path, line_no, line,
         regexp_split_to_array(
           regexp_replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                          '[^A-Za-z0-9_]+$', ''),
           '[^A-Za-z0-9_]') AS pieces
  FROM src
),
classified AS (
  SELECT path, line_no, len(pieces) AS n_fields,
         coalesce(line IS NOT NULL
                  AND len(list_filter(pieces, lambda p: NOT regexp_full_match(p, '[0-9]+'))) = 0, false) AS ok
  FROM split
),
widths AS (
  SELECT path, n_fields AS width FROM (
    SELECT path, n_fields, row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, n_fields) AS r
    FROM classified WHERE ok GROUP BY path, n_fields
  ) WHERE r = 1
)
SELECT c.path, count(*) AS n_lines,
       count(*) FILTER (WHERE ok AND n_fields = w.width) AS n_valid,
       count(*) FILTER (WHERE NOT ok OR n_fields <> w.width OR w.width IS NULL) AS n_rejected,
       CAST(max(w.width) AS INTEGER) AS width
FROM classified c LEFT JOIN widths w ON c.path = w.path
GROUP BY c.path
