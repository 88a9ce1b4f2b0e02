-- The ten most frequent kept words (at least 4 letters); none when ten or fewer words exist.
WITH lines AS (SELECT DISTINCT path, line_no, text FROM prose_lines),
pieces AS (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS term FROM lines),
counts AS (
  SELECT term, count(*) AS n FROM pieces
  WHERE regexp_full_match(term, '[A-Za-z]{4,}') GROUP BY term
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, term DESC) AS INTEGER) AS rank, term, n,
         count(*) OVER () AS words
  FROM counts
)
SELECT rank, term, n FROM ranked WHERE rank <= 10 AND words > 10
