WITH entries AS (
    SELECT *, unnest(probs) AS p, (generate_subscripts(probs, 1) - 1)::INTEGER AS class_no
    FROM fold_scores
    WHERE sample_id IS NOT NULL AND true_class IS NOT NULL AND len(probs) >= 3
      AND len(list_filter(probs, lambda x: x BETWEEN 0 AND 1)) = len(probs)
), means AS (
    SELECT dataset, learner, sample_id, true_class, class_no, count(*) AS n, avg(p) AS mean FROM entries GROUP BY ALL
), decisions AS (
    SELECT dataset, learner, sample_id, true_class, first(class_no ORDER BY round(mean, 12) DESC, class_no) AS pred_class
    FROM means GROUP BY ALL
), classes AS (
    SELECT DISTINCT dataset, learner, unnest([true_class, pred_class]) AS class_no FROM decisions
), counts AS (
    SELECT dataset, learner, class_no, count(*) FILTER (true_class = class_no) AS support,
           count(*) FILTER (pred_class = class_no) AS n_predicted,
           count(*) FILTER (true_class = class_no AND pred_class = class_no) AS tp
    FROM classes JOIN decisions USING (dataset, learner) GROUP BY ALL
)
SELECT dataset, learner, class_no, support, n_predicted, tp AS n_correct,
       coalesce(tp / nullif(n_predicted, 0), 0) AS "precision", coalesce(tp / nullif(support, 0), 0) AS recall,
       2 * tp / (support + n_predicted) AS f1, sum(tp) OVER run / sum(support) OVER run AS accuracy,
       sum(support * 2 * tp / (support + n_predicted)) OVER run / sum(support) OVER run AS f1_weighted
FROM counts WINDOW run AS (PARTITION BY dataset, learner)
