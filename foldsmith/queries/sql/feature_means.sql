-- Each feature's mean finite importance, and whether every fold of its run has it.
WITH once AS (SELECT DISTINCT * FROM fold_importances), runs AS (
    SELECT dataset, learner, count(DISTINCT (repeat_no, fold)) AS n_folds FROM once GROUP BY ALL
)
SELECT dataset, learner, feature, count(*) FILTER (isfinite(importance)) AS n_values,
       round(avg(importance) FILTER (isfinite(importance)), 12) AS importance_mean, count(*) = max(n_folds) AS complete
FROM once JOIN runs USING (dataset, learner) GROUP BY ALL
