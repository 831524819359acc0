WITH scores AS (${two_class_scores}), cells AS (
    SELECT dataset, learner, sample_id, true_class, repeat_no, fold, avg(prob_1) AS cell
    FROM (SELECT DISTINCT dataset, learner, sample_id, true_class FROM scores)
    JOIN (SELECT DISTINCT dataset, learner, repeat_no, fold FROM scores) USING (dataset, learner)
    LEFT JOIN scores USING (dataset, learner, sample_id, true_class, repeat_no, fold)
    GROUP BY ALL
)
SELECT dataset, learner, sample_id, true_class,
       row_number() OVER (PARTITION BY dataset, learner ORDER BY sample_id, true_class) AS row_no,
       list(cell ORDER BY repeat_no, fold) AS scores, avg(cell) AS prob_mean
FROM cells GROUP BY dataset, learner, sample_id, true_class
