WITH loads AS (
    SELECT dataset, learner, CASE WHEN max(epoch(written_at)) < epoch(DATE '2024-03-15') THEN 1 ELSE 2 END AS load_no
    FROM (${fold_predictions}) GROUP BY ALL
)
SELECT dataset, learner, load_no, dataset || '_mean_cv' || count(DISTINCT fold) AS summary_name, count(*) AS n_folds,
       avg(accuracy) AS accuracy, avg("precision") AS "precision", avg(recall) AS recall, avg(f1) AS f1
FROM (${fold_metric_summary}) JOIN loads USING (dataset, learner) GROUP BY dataset, learner, load_no
