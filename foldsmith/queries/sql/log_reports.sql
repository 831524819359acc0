-- The finished reports of all searches.
WITH lines AS (${log_lines})
SELECT s.search_id, s.line_no, s.score, c.cols, p.params
FROM lines s
JOIN lines c ON c.search_id = s.search_id AND c.line_no = s.line_no + 2
JOIN lines p ON p.search_id = s.search_id AND p.line_no = s.line_no + 3
WHERE s.score IS NOT NULL AND c.cols IS NOT NULL AND p.params IS NOT NULL
