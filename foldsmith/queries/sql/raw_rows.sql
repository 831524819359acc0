-- The later lines of every raw file next to their header.
SELECT l.*, h.header, len(l.cells) = len(h.header) AS well_formed
FROM (${raw_lines}) l JOIN (${raw_headers}) h USING (file_id)
WHERE l.line_no > 1
