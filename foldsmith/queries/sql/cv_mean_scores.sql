WITH entries AS (
    SELECT *, unnest(probs) AS p, (generate_subscripts(probs, 1) - 1)::INTEGER AS class_no
    FROM fold_scores
    WHERE sample_id IS NOT NULL AND true_class IS NOT NULL AND len(probs) >= 2
      AND len(list_filter(probs, lambda x: x BETWEEN 0 AND 1)) = len(probs)
), means AS (
    SELECT dataset, learner, sample_id, true_class, class_no, count(*) AS n, avg(p) AS mean FROM entries GROUP BY ALL
)
SELECT dataset, learner, sample_id, true_class, max(n) AS n_scores, list(mean ORDER BY class_no) AS prob_means,
       first(class_no ORDER BY round(mean, 12) DESC, class_no) AS best_class
FROM means GROUP BY ALL
