-- Per labelled file: lines, valid, bad and ragged lines, and feature width.
WITH src AS (SELECT DISTINCT path, line_no, line FROM labeled_lines),
pieces AS (
  SELECT path, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM src
),
fields AS (
  SELECT path, line_no, line, p,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                               '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                       THEN regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS DOUBLE) AS label,
         CASE WHEN regexp_replace(coalesce(p[2], ''), ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(p[2], ' +$', ''), ' ') END AS f
  FROM pieces
),
typed AS (
  SELECT path, line_no, line, p, label, len(f) AS n_fields,
         list_transform(f, lambda x: CASE
           WHEN regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                  '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS v
  FROM fields
),
classified AS (
  SELECT path, line_no, n_fields, label, v AS features,
         coalesce(line IS NOT NULL AND len(p) >= 2 AND n_fields > 0
                  AND label IS NOT NULL AND NOT isinf(label) AND NOT isnan(label)
                  AND len(list_filter(v, lambda x: x IS NULL OR isinf(x) OR isnan(x))) = 0, false) AS ok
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
FROM classified c LEFT JOIN widths w ON c.path = w.path
GROUP BY c.path
