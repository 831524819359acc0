WITH first_runs AS (
    SELECT f.data_path, min(r.run_id) AS run_id
    FROM csv_files f JOIN run_manifest r ON f.data_path IN (r.train_path, r.test_path) GROUP BY ALL
), names AS (
    SELECT run_id, list(feature ORDER BY feature) AS names FROM (${run_features}) GROUP BY ALL
), picked AS (
    SELECT l.file_id, l.line_no, l.well_formed, list_contains(header, target_col) AS has_target,
           nullif(cells[list_position(header, id_col)], '') AS sample_id,
           cells[list_position(header, target_col)] AS target,
           list_transform(coalesce(names, []), lambda n: coalesce(cells[list_position(header, n)], '')) AS texts
    FROM (${raw_rows}) l
    JOIN first_runs USING (data_path) JOIN run_manifest USING (run_id) LEFT JOIN names USING (run_id)
), judged AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN has_target AND NOT (regexp_full_match(target, ${decimal})
                                 AND try_cast(target AS DOUBLE) % 1 = 0) THEN 'bad_target'
        WHEN len(list_filter(texts, lambda t: NOT regexp_full_match(t, ${decimal}))) > 0 THEN 'bad_feature'
        ELSE 'ok' END AS status
    FROM picked
)
SELECT file_id, line_no, status,
       CASE WHEN status = 'ok' THEN sample_id END AS sample_id,
       CASE WHEN status = 'ok' THEN try_cast(try_cast(target AS DOUBLE) AS BIGINT) END AS true_class,
       CASE WHEN status = 'ok' THEN try_cast(texts AS DOUBLE[]) END AS features
FROM judged
