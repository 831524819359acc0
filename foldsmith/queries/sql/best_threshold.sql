SELECT folder, file_name, step, threshold, "precision", recall, f_measure,
       max(CASE WHEN step = 10 THEN f_measure END) OVER (PARTITION BY folder, file_name) AS f_measure_at_half
FROM (${threshold_sweep_holdout}) WHERE tp > 0
QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY f_measure DESC, step) = 1
