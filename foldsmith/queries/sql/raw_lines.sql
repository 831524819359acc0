-- Every non-empty line of every raw file with its unquoted cells; line 1 is the header.
WITH files AS (
    SELECT file_id, data_path,
           regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM csv_files
), lines AS (
    SELECT file_id, data_path, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no FROM files
)
SELECT file_id, data_path, line_no,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                      lambda c: CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
FROM lines WHERE line <> ''
