-- The held-out predictions that have both classes.
SELECT * FROM fold_scores WHERE true_class IS NOT NULL AND pred_class IS NOT NULL
