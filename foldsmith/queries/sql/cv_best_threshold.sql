SELECT dataset, learner, step, threshold, "precision", recall, f_measure,
       max(CASE WHEN step = 10 THEN f_measure END) OVER (PARTITION BY dataset, learner) AS f_measure_at_half
FROM (${threshold_sweep_cv}) WHERE tp > 0
QUALIFY row_number() OVER (PARTITION BY dataset, learner ORDER BY f_measure DESC, step) = 1
