-- Final running word counts: kept words of at least 4 letters over distinct lines.
WITH lines AS (SELECT DISTINCT path, line_no, text FROM prose_lines),
pieces AS (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS term FROM lines)
SELECT term, count(*) AS n FROM pieces
WHERE regexp_full_match(term, '[A-Za-z]{4,}') GROUP BY term
