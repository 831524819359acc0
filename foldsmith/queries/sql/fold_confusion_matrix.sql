WITH classes AS (${fold_classes}), grid AS (
    SELECT dataset, learner, repeat_no, fold, a.class_no AS true_class, b.class_no AS pred_class
    FROM classes a JOIN classes b USING (dataset, learner, repeat_no, fold)
)
SELECT dataset, learner, repeat_no, fold, true_class, pred_class, count(s.written_at) AS n
FROM grid LEFT JOIN fold_scores s USING (dataset, learner, repeat_no, fold, true_class, pred_class) GROUP BY ALL
