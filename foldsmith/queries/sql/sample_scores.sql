-- Each sample's mean two-class score.
SELECT dataset, learner, sample_id, true_class = 1 AS positive, round(avg(prob_1), 12) AS score
FROM (${two_class_scores}) GROUP BY ALL
