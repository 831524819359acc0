WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY dataset, learner, repeat_no, fold, class_no ORDER BY score)
              + (count(*) OVER (PARTITION BY dataset, learner, repeat_no, fold, class_no, score) - 1) / 2 AS midrank
    FROM (${class_scores}) WHERE pred_class IS NOT NULL
), sums AS (
    SELECT dataset, learner, repeat_no, fold, class_no, count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n,
           sum(midrank) FILTER (positive) AS rank_sum
    FROM ranked GROUP BY ALL
)
SELECT dataset, learner, class_no, count(*) AS n_folds, avg(support) AS support, avg("precision") AS "precision",
       avg(recall) AS recall, avg(f1) AS f1, avg((rank_sum - p * (p + 1) / 2) / nullif(p * n, 0)) AS auc_roc
FROM (${fold_class_report}) LEFT JOIN sums USING (dataset, learner, repeat_no, fold, class_no) GROUP BY ALL
