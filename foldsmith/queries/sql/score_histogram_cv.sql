WITH bins AS (
    SELECT *, score >= bin_no / 20 AND (score < (bin_no + 1) / 20 OR bin_no = 19) AS inside
    FROM (SELECT *, unnest(range(20))::INTEGER AS bin_no FROM (${sample_scores}) WHERE score BETWEEN 0 AND 1)
)
SELECT dataset, learner, bin_no, count(*) FILTER (inside AND NOT positive) AS n_class_0,
       count(*) FILTER (inside AND positive) AS n_class_1
FROM bins GROUP BY ALL
