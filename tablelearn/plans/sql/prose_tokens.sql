-- Word pieces (runs of ASCII letters, digits, underscore) of every distinct line, 0-based pos.
WITH lines AS (SELECT DISTINCT path, line_no, text FROM prose_lines),
pieces AS (SELECT path, line_no, regexp_extract_all(text, '[A-Za-z0-9_]+') AS p FROM lines)
SELECT path, line_no, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS pos, unnest(p) AS token
FROM pieces
