-- The classes that are true or predicted in each fold.
SELECT DISTINCT dataset, learner, repeat_no, fold, unnest([true_class, pred_class]) AS class_no FROM (${fold_predictions})
