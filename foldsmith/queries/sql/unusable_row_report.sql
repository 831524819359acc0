WITH cells AS (
    SELECT 'binary_train' AS dataset, *
    FROM (SELECT row_id, coalesce(true_class IN (0, 1), false) AS labelled, COLUMNS('^f_')::DOUBLE FROM binary_train)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('^f_')))
    UNION ALL
    SELECT 'binary_test' AS dataset, *
    FROM (SELECT row_id, coalesce(true_class IN (0, 1), false) AS labelled, COLUMNS('^f_')::DOUBLE FROM binary_test)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('^f_')))
    UNION ALL
    SELECT 'multi_rows' AS dataset, *
    FROM (SELECT row_id, coalesce(true_class IN (0, 1, 2, 3, 4), false) AS labelled, COLUMNS('^f_')::DOUBLE FROM multi_rows)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('^f_')))
), faults AS (
    SELECT dataset, row_id, labelled,
           string_agg(feature, ',' ORDER BY feature) FILTER (v IS NULL OR NOT isfinite(v)) AS names
    FROM cells GROUP BY ALL
)
SELECT dataset, CASE WHEN labelled THEN 'bad_feature' ELSE 'bad_target' END AS reason,
       coalesce(names, '') AS bad_features, count(*) AS n_rows
FROM faults WHERE names IS NOT NULL OR NOT labelled GROUP BY ALL
