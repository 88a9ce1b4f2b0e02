-- Every valid labelled row scored with its file's gradient-descent model.
WITH RECURSIVE src AS (SELECT DISTINCT path, line_no, line FROM labeled_lines),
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
),
rows AS (SELECT c.path, c.line_no, c.label, c.features FROM classified c JOIN widths w ON c.path = w.path
  WHERE c.ok AND c.n_fields = w.width),
cells AS (
  SELECT r.path, i, j, sum(r.features[i] * r.features[j]) AS s
  FROM rows r, unnest(range(1, len(r.features) + 1)) AS a(i), unnest(range(1, len(r.features) + 1)) AS b(j)
  GROUP BY r.path, i, j
),
xy AS (
  SELECT r.path, i, sum(r.features[i] * r.label) AS s
  FROM rows r, unnest(range(1, len(r.features) + 1)) AS a(i)
  GROUP BY r.path, i
),
stats AS (
  SELECT c.path, n.n, n.d, list(c.s ORDER BY c.i, c.j) AS g,
         (SELECT list(x.s ORDER BY x.i) FROM xy x WHERE x.path = c.path) AS b
  FROM cells c JOIN (SELECT path, count(*) AS n, max(len(features)) AS d FROM rows GROUP BY path) n
    ON c.path = n.path
  GROUP BY c.path, n.n, n.d
),
sgd AS (
  SELECT path, 0 AS t, list_transform(range(1, d + 1), lambda i: 0.0::DOUBLE) AS w FROM stats
  UNION ALL
  SELECT s.path, g.t + 1,
         list_transform(range(1, s.d + 1), lambda i:
           g.w[i] - (1e-8 / sqrt(g.t + 1)) *
             (list_sum(list_transform(range(1, s.d + 1), lambda j: s.g[(i - 1) * s.d + j] * g.w[j])) - s.b[i]) / s.n)
  FROM sgd g JOIN stats s ON g.path = s.path
  WHERE g.t < 100
),
model AS (SELECT s.path, s.n AS n_rows, g.w AS weights FROM sgd g JOIN stats s ON g.path = s.path WHERE g.t = 100),
scored AS (
  SELECT r.path, r.line_no, r.label,
         list_sum(list_transform(range(1, len(r.features) + 1), lambda i: r.features[i] * m.weights[i])) AS prediction
  FROM rows r JOIN model m ON r.path = m.path
)
SELECT path, line_no, prediction, label, (prediction - label) ** 2 AS sq_error FROM scored
