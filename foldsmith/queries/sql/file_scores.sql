-- The rows of score files that have class 0 or 1 and a score.
SELECT *, prob_1 AS score, true_class = 1 AS positive FROM holdout_scores WHERE true_class IN (0, 1) AND NOT isnan(prob_1)
