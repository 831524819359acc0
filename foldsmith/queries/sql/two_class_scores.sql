-- The identified rows of class 0 or 1 with two valid probabilities.
SELECT *, probs[2] AS prob_1 FROM fold_scores
WHERE sample_id IS NOT NULL AND true_class IN (0, 1) AND len(probs) = 2
  AND probs[1] BETWEEN 0 AND 1 AND probs[2] BETWEEN 0 AND 1 AND NOT isnan(probs[1] + probs[2])
