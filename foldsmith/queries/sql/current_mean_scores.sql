SELECT dataset, learner, sample_id, true_class, count(*) AS n_scores, avg(prob_1) AS prob_mean,
       make_timestamp(max(epoch_us(written_at))) AS last_written_at
FROM (${two_class_scores}) GROUP BY ALL
