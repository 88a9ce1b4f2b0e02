-- The ten words of each document with the highest n * ln((N + 1) / (n_docs + 1)).
WITH lines AS (SELECT DISTINCT path, line_no, text FROM prose_lines),
pieces AS (SELECT path, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS term FROM lines),
counts AS (SELECT path, term, count(*) AS n FROM pieces
           WHERE regexp_full_match(term, '[A-Za-z]{5,}') GROUP BY path, term),
scored AS (SELECT path, term, n, count(*) OVER (PARTITION BY term) AS n_docs,
                  n * ln(((SELECT count(DISTINCT path) FROM prose_lines) + 1.0)
                         / (count(*) OVER (PARTITION BY term) + 1)) AS score
           FROM counts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, term) AS rank
           FROM scored WHERE score > 0)
SELECT path, rank, term, n, n_docs, score FROM ranked WHERE rank <= 10
