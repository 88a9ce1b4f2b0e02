-- Topic vocabulary without its ten most frequent terms, renumbered in term order.
WITH lines AS (SELECT DISTINCT path, line_no, text FROM prose_lines),
pieces AS (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS term FROM lines),
counts AS (
  SELECT term, count(*) AS n FROM pieces
  WHERE regexp_full_match(term, '[A-Za-z]{5,}') GROUP BY term
),
ranked AS (
  SELECT term, n, row_number() OVER (ORDER BY n DESC, term DESC) AS rank, count(*) OVER () AS words
  FROM counts
),
kept AS (SELECT term, n FROM ranked WHERE rank > 10 AND words > 10)
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, n FROM kept
