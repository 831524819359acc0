WITH headers AS (${raw_headers}), first_headers AS (
    SELECT data_path AS train_path, arg_min(header, file_id) AS first_header FROM headers GROUP BY ALL
)
SELECT run_id, feature,
       (row_number() OVER (PARTITION BY run_id ORDER BY feature) - 1)::INTEGER AS sorted_pos,
       (list_position(list_filter(first_header, lambda n: n NOT IN (id_col, target_col)), feature) - 1)::INTEGER AS file_pos,
       (SELECT count(*) FROM headers h
        WHERE h.data_path = r.train_path AND NOT list_contains(h.header, f.feature)) AS train_files_lacking,
       (SELECT count(*) FROM headers h
        WHERE h.data_path = r.test_path AND NOT list_contains(h.header, f.feature)) AS test_files_lacking
FROM (${run_features}) f JOIN run_manifest r USING (run_id) JOIN first_headers USING (train_path)
