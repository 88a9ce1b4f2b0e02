-- Topic vocabulary: every kept word of at least 5 letters, ids in ascending term order.
WITH lines AS (SELECT DISTINCT path, line_no, text FROM prose_lines),
pieces AS (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS term FROM lines),
counts AS (
  SELECT term, count(*) AS n FROM pieces
  WHERE regexp_full_match(term, '[A-Za-z]{5,}') GROUP BY term
)
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, n FROM counts
