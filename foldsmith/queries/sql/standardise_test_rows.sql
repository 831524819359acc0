WITH stats AS (
    SELECT feature, avg(v) AS mean, CASE WHEN min(v) = max(v) THEN 1 ELSE stddev_pop(v) END AS scale
    FROM (${train_values}) GROUP BY ALL
)
SELECT row_id, sample_id, true_class, list((v - mean) / scale ORDER BY feature) AS z
FROM (${test_values}) JOIN stats USING (feature) JOIN binary_test USING (row_id) GROUP BY ALL
