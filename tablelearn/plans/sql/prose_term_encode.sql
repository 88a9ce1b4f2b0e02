-- Every topic-length word occurrence as (doc_id, line_no, pos, term_id).
WITH lines AS (SELECT DISTINCT path, line_no, text FROM prose_lines),
pieces AS (SELECT path, line_no, regexp_extract_all(text, '[A-Za-z0-9_]+') AS p FROM lines),
tokens AS (
  SELECT path, line_no, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS pos, unnest(p) AS token
  FROM pieces
),
kept AS (SELECT * FROM tokens WHERE regexp_full_match(token, '[A-Za-z]{5,}')),
vocab AS (SELECT token AS term, row_number() OVER (ORDER BY token) - 1 AS term_id
          FROM (SELECT DISTINCT token FROM kept)),
docs AS (SELECT path, row_number() OVER (ORDER BY path) - 1 AS doc_id
         FROM (SELECT DISTINCT path FROM prose_lines))
SELECT d.doc_id, k.line_no, k.pos, v.term_id
FROM kept k JOIN docs d ON k.path = d.path JOIN vocab v ON k.token = v.term
