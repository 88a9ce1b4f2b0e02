-- One row per file: distinct lines joined by line feeds in line_no order, nulls as empty lines.
WITH lines AS (SELECT DISTINCT path, line_no, coalesce(text, '') AS text FROM prose_lines)
SELECT path, count(*) AS n_lines, string_agg(text, chr(10) ORDER BY line_no) AS body
FROM lines GROUP BY path
