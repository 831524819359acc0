-- The header names of each run's training files other than id and target.
SELECT DISTINCT r.run_id, n.feature
FROM run_manifest r
JOIN (SELECT data_path, unnest(header) AS feature FROM (${raw_headers})) n ON n.data_path = r.train_path
WHERE n.feature NOT IN (r.id_col, r.target_col)
