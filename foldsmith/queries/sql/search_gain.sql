WITH runs AS (SELECT dataset, learner, avg(f1) AS f1 FROM (${fold_metric_summary}) GROUP BY ALL)
SELECT a.dataset, a.learner, a.f1 AS f1_before, b.f1 AS f1_after, round(b.f1 - a.f1, 12) AS gain
FROM runs a JOIN runs b ON b.learner = a.learner AND b.dataset = a.dataset || '_ga_' || a.learner
