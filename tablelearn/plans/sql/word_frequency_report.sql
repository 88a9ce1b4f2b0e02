-- Kept words of at least 4 letters with counts, positioned by ascending count then term.
WITH lines AS (SELECT DISTINCT path, line_no, text FROM prose_lines),
pieces AS (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS term FROM lines),
counts AS (
  SELECT term, count(*) AS n FROM pieces
  WHERE regexp_full_match(term, '[A-Za-z]{4,}') GROUP BY term
)
SELECT CAST(row_number() OVER (ORDER BY n, term) AS INTEGER) AS position, term, n FROM counts
