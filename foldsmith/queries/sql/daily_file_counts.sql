SELECT f.data_path, make_timestamp(epoch_us(f.sent_at))::DATE AS sent_day, count(DISTINCT f.file_id) AS n_files,
       count(*) FILTER (l.line_no IS NULL) AS n_empty_files, count(*) FILTER (well_formed) AS n_records,
       count(*) FILTER (NOT well_formed) AS n_malformed,
       coalesce(sum(len(list_filter(cells, lambda c: c = ''))) FILTER (well_formed), 0)::BIGINT AS n_empty_cells
FROM csv_files f LEFT JOIN (${raw_rows}) l ON l.file_id = f.file_id GROUP BY ALL
