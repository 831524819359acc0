WITH first_headers AS (
    SELECT data_path AS train_path, arg_min(header, file_id) AS header FROM (${raw_headers}) GROUP BY ALL
), runs AS (
    SELECT r.*, list_filter(header, lambda n: n NOT IN (id_col, target_col)) AS features,
           try_cast(string_split(cols_text, ',') AS DOUBLE[]) AS positions
    FROM run_manifest r JOIN first_headers USING (train_path)
    WHERE regexp_full_match(cols_text, '[0-9]+(,[0-9]+)*')
), sides AS (
    SELECT run_id, id_col, target_col, list_transform(positions, lambda p: features[try_cast(p AS INTEGER) + 1]) AS names,
           unnest(['train', 'test']) AS file_role, unnest([train_path, test_path]) AS data_path
    FROM runs WHERE list_max(positions) < len(features)
)
SELECT run_id, file_role, file_id, line_no,
       nullif(l.cells[list_position(header, id_col)], '') AS sample_id,
       list_transform(names, lambda n: nullif(l.cells[list_position(header, n)], '')) AS cells,
       nullif(l.cells[list_position(header, target_col)], '') AS target_text
FROM sides JOIN (${raw_rows}) l USING (data_path)
WHERE well_formed
