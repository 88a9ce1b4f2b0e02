-- One row per distinct (path, line_no) of the prose lines, text unchanged.
SELECT DISTINCT path, line_no, text FROM prose_lines
