-- One document per distinct path, ids in ascending path order.
SELECT row_number() OVER (ORDER BY path) - 1 AS doc_id, path
FROM (SELECT DISTINCT path FROM prose_lines)
