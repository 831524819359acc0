WITH latest AS (
    SELECT folder, file_name, make_timestamp(max(epoch_us(written_at))) AS last_written_at FROM (${file_scores}) GROUP BY ALL
)
SELECT folder, file_name, step, tp, fn, fp, tn, f_measure, last_written_at
FROM (${threshold_sweep_holdout}) JOIN latest USING (folder, file_name)
