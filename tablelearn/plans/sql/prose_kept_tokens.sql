-- Kept word pieces (ASCII letters only) for minimum lengths 4 and 5.
WITH lines AS (SELECT DISTINCT path, line_no, text FROM prose_lines),
pieces AS (SELECT path, line_no, regexp_extract_all(text, '[A-Za-z0-9_]+') AS p FROM lines),
tokens AS (
  SELECT path, line_no, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS pos, unnest(p) AS token
  FROM pieces
),
runs AS (SELECT * FROM (VALUES (4), (5)) AS r(min_len))
SELECT CAST(r.min_len AS INTEGER) AS min_len, t.path, t.line_no, t.pos, t.token
FROM tokens t JOIN runs r ON length(t.token) >= r.min_len
WHERE regexp_full_match(t.token, '[A-Za-z]+')
