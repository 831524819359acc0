WITH decisions AS (
    SELECT *, score >= step / 20 AS predicted FROM (SELECT *, unnest(range(1, 20))::INTEGER AS step FROM (${sample_scores}))
), counts AS (
    SELECT dataset, learner, step, step / 20 AS threshold,
           count(*) FILTER (positive AND predicted) AS tp, count(*) FILTER (positive AND NOT predicted) AS fn,
           count(*) FILTER (NOT positive AND predicted) AS fp, count(*) FILTER (NOT positive AND NOT predicted) AS tn
    FROM decisions GROUP BY ALL
)
SELECT *, (tp + tn) / (tp + fn + fp + tn) AS accuracy, tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(tp + fn, 0) AS recall, tn / nullif(tn + fp, 0) AS specificity,
       2 * nullif(tp, 0) / (2 * tp + fp + fn) AS f_measure
FROM counts
