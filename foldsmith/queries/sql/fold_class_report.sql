WITH counts AS (
    SELECT dataset, learner, repeat_no, fold, class_no, count(*) FILTER (true_class = class_no) AS support,
           count(*) FILTER (pred_class = class_no) AS n_predicted,
           count(*) FILTER (true_class = class_no AND pred_class = class_no) AS tp
    FROM (${fold_classes}) JOIN (${fold_predictions}) USING (dataset, learner, repeat_no, fold) GROUP BY ALL
)
SELECT dataset, learner, repeat_no, fold, class_no, support, n_predicted,
       coalesce(tp / nullif(n_predicted, 0), 0) AS "precision", coalesce(tp / nullif(support, 0), 0) AS recall,
       2 * tp / (support + n_predicted) AS f1
FROM counts
