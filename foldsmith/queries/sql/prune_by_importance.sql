SELECT dataset, learner, count(*) FILTER (feature <> 'intercept') AS n_features,
       coalesce(list(feature ORDER BY feature) FILTER (eligible AND importance_mean > 0), []) AS kept,
       coalesce(list(feature ORDER BY feature) FILTER (eligible AND importance_mean > 1e-4), []) AS kept_strict,
       coalesce(list(feature ORDER BY feature) FILTER (eligible AND importance_mean < 0), []) AS dropped_negative
FROM (SELECT *, complete AND feature <> 'intercept' AS eligible FROM (${feature_means})) GROUP BY ALL
