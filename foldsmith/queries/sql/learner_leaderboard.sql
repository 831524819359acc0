WITH runs AS (
    SELECT dataset, learner, count(*) AS n_folds, round(avg(f1), 12) AS f1_mean,
           round(stddev_pop(f1), 12) AS f1_deviation, avg(accuracy) AS accuracy_mean
    FROM (${fold_metric_summary}) GROUP BY ALL
)
SELECT *, (SELECT 1 + count(*) FROM runs o WHERE o.dataset = r.dataset AND o.f1_mean > r.f1_mean)::INTEGER AS place
FROM runs r
