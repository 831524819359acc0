-- Each labelled row's probability of each class, where it lies within [0, 1].
SELECT *, true_class = class_no AS positive
FROM (SELECT *, unnest(probs) AS score, (generate_subscripts(probs, 1) - 1)::INTEGER AS class_no FROM fold_scores)
WHERE true_class IS NOT NULL AND score BETWEEN 0 AND 1 AND NOT isnan(score)
