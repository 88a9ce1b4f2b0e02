-- One-centre k-means per point file: mean point and the sum of squared distances to it.
WITH pts AS (
  SELECT path, line_no, features FROM (
WITH src AS (SELECT DISTINCT path, line_no, line FROM point_lines),
split AS (
  SELECT path, line_no, line,
         string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ') AS fields
  FROM src
),
fields AS (
  SELECT path, line_no, line, fields,
         list_transform(fields, lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t
  FROM split
),
typed AS (
  SELECT path, line_no, line, len(fields) AS n_fields,
         list_transform(t, lambda f: CASE WHEN regexp_full_match(f, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                                     THEN TRY_CAST(f AS DOUBLE) END) AS v
  FROM fields
),
classified AS (
  SELECT path, line_no, n_fields,
         list_transform(v, lambda x: CASE WHEN isinf(x) OR isnan(x) THEN NULL ELSE x END) AS features
  FROM typed
),
parsed AS (
  SELECT * FROM classified
  WHERE features IS NOT NULL AND list_count(features) = len(features)
),
widths AS (
  SELECT path, n_fields AS width FROM (
    SELECT path, n_fields, row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, n_fields) AS r
    FROM parsed GROUP BY path, n_fields
  ) WHERE r = 1
)
SELECT p.path, p.line_no, p.features FROM parsed p JOIN widths w ON p.path = w.path
WHERE p.n_fields = w.width
  )
),
long AS (SELECT path, line_no, generate_subscripts(features, 1) AS dim, unnest(features) AS x FROM pts),
means AS (SELECT path, dim, avg(x) AS m FROM long GROUP BY path, dim),
cost AS (
  SELECT l.path, sum((l.x - m.m) * (l.x - m.m)) AS cost
  FROM long l JOIN means m ON l.path = m.path AND l.dim = m.dim GROUP BY l.path
)
SELECT p.path, p.n_points, c.center, k.cost
FROM (SELECT path, count(*) AS n_points FROM pts GROUP BY path) p
JOIN (SELECT path, list(m ORDER BY dim) AS center FROM means GROUP BY path) c ON p.path = c.path
JOIN cost k ON p.path = k.path
