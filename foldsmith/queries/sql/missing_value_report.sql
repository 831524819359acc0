WITH cells AS (
    SELECT 'binary_train' AS table_name, * FROM (SELECT COLUMNS('^f_')::DOUBLE FROM binary_train)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
    UNION ALL
    SELECT 'binary_test' AS table_name, * FROM (SELECT COLUMNS('^f_')::DOUBLE FROM binary_test)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
    UNION ALL
    SELECT 'unlabelled_rows' AS table_name, * FROM (SELECT COLUMNS('^f_')::DOUBLE FROM unlabelled_rows)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
    UNION ALL
    SELECT 'multi_rows' AS table_name, * FROM (SELECT COLUMNS('^f_')::DOUBLE FROM multi_rows)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
)
SELECT table_name, feature, count(*) AS n_rows, count(*) FILTER (v IS NULL) AS n_null,
       count(*) FILTER (isnan(v)) AS n_nan, count(*) FILTER (isinf(v)) AS n_infinite,
       count(*) = count(*) FILTER (isfinite(v)) AS complete
FROM cells GROUP BY ALL
