SELECT dataset, learner, repeat_no, fold, dataset || '_cv' || fold || '_seed' || repeat_no AS fold_name,
       sum(support)::BIGINT AS n_rows, sum(round(recall * support)) / sum(support) AS accuracy,
       CASE WHEN bool_and(class_no IN (0, 1)) THEN coalesce(max("precision") FILTER (class_no = 1), 0)
            ELSE sum("precision" * support) / sum(support) END AS "precision",
       CASE WHEN bool_and(class_no IN (0, 1)) THEN coalesce(max(recall) FILTER (class_no = 1), 0)
            ELSE sum(recall * support) / sum(support) END AS recall,
       CASE WHEN bool_and(class_no IN (0, 1)) THEN coalesce(max(f1) FILTER (class_no = 1), 0)
            ELSE sum(f1 * support) / sum(support) END AS f1
FROM (${fold_class_report}) GROUP BY dataset, learner, repeat_no, fold
