WITH scored AS (
    ${class_scores}
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY dataset, learner, repeat_no, fold, class_no ORDER BY score)
              + (count(*) OVER (PARTITION BY dataset, learner, repeat_no, fold, class_no, score) - 1) / 2 AS midrank,
           sum(positive::INTEGER) OVER above AS tp, count(*) OVER above AS predicted
    FROM scored WINDOW above AS (PARTITION BY dataset, learner, repeat_no, fold, class_no ORDER BY score DESC)
), roc AS (
    SELECT dataset, learner, repeat_no, fold, class_no, count(*) FILTER (positive) AS n_positive,
           count(*) FILTER (NOT positive) AS n_negative, sum(midrank) FILTER (positive) AS rank_sum
    FROM ranked GROUP BY ALL
), strips AS (
    SELECT *, (tp - lag(tp, 1, 0) OVER along) * (tp / predicted + lag(tp / predicted, 1, 1) OVER along) / 2 AS strip
    FROM (SELECT DISTINCT dataset, learner, repeat_no, fold, class_no, score, tp, predicted FROM ranked)
    WINDOW along AS (PARTITION BY dataset, learner, repeat_no, fold, class_no ORDER BY score DESC)
), pr AS (
    SELECT dataset, learner, repeat_no, fold, class_no, sum(strip) AS area FROM strips GROUP BY ALL
)
SELECT dataset, learner, repeat_no, fold, class_no, n_positive, n_negative,
       (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc_roc,
       area / nullif(n_positive, 0) AS auc_pr
FROM roc JOIN pr USING (dataset, learner, repeat_no, fold, class_no)
