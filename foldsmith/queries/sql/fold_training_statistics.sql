WITH cells AS (${train_values}), folds AS (
    SELECT row_id, ntile(5) OVER (PARTITION BY true_class ORDER BY row_id) - 1 AS own_fold
    FROM binary_train WHERE true_class IN (0, 1) AND row_id IN (SELECT row_id FROM cells)
), training AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM cells JOIN folds USING (row_id)
)
SELECT fold, feature, count(*) AS n_train, avg(v) AS mean, CASE WHEN min(v) = max(v) THEN 1 ELSE stddev_pop(v) END AS scale
FROM training WHERE fold <> own_fold GROUP BY ALL
