-- Per point file: lines, valid, bad (null, empty or non-finite field) and ragged lines, width.
WITH src AS (SELECT DISTINCT path, line_no, line FROM point_lines),
split AS (
  SELECT path, line_no, line,
         string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ') AS fields
  FROM src
),
typed AS (
  SELECT path, line_no, line, len(fields) AS n_fields,
         list_transform(fields, lambda f: CASE
           WHEN regexp_full_match(regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                  '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS v
  FROM split
),
classified AS (
  SELECT path, line_no, n_fields,
         line IS NOT NULL
           AND list_count(list_filter(v, lambda x: x IS NOT NULL AND NOT isinf(x) AND NOT isnan(x))) = len(v)
           AS ok
  FROM typed
),
widths AS (
  SELECT path, n_fields AS width FROM (
    SELECT path, n_fields, row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, n_fields) AS r
    FROM classified WHERE ok GROUP BY path, n_fields
  ) WHERE r = 1
)
SELECT c.path, count(*) AS n_lines,
       count(*) FILTER (WHERE ok AND n_fields = w.width) AS n_valid,
       count(*) FILTER (WHERE NOT ok) AS n_bad,
       count(*) FILTER (WHERE ok AND n_fields <> w.width) AS n_ragged,
       CAST(max(w.width) AS INTEGER) AS width
FROM (SELECT path, line_no, n_fields, coalesce(ok, false) AS ok FROM classified) c
LEFT JOIN widths w ON c.path = w.path
GROUP BY c.path
