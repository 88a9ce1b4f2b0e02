-- True count of each vocabulary term in each document.
WITH lines AS (SELECT DISTINCT path, line_no, text FROM prose_lines),
pieces AS (SELECT path, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS term FROM lines),
kept AS (SELECT * FROM pieces WHERE regexp_full_match(term, '[A-Za-z]{5,}')),
vocab AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id
          FROM (SELECT DISTINCT term FROM kept)),
docs AS (SELECT path, row_number() OVER (ORDER BY path) - 1 AS doc_id
         FROM (SELECT DISTINCT path FROM prose_lines))
SELECT d.doc_id, v.term_id, count(*) AS n
FROM kept k JOIN docs d ON k.path = d.path JOIN vocab v ON k.term = v.term
GROUP BY d.doc_id, v.term_id
