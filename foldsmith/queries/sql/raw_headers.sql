-- The header names of every raw file that has text.
SELECT file_id, data_path, cells AS header FROM (${raw_lines}) WHERE line_no = 1
