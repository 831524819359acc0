-- The feature values of the rows of binary_test whose features are all finite.
SELECT * FROM (SELECT DISTINCT row_id, COLUMNS('^f_')::DOUBLE FROM binary_test)
UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('^f_')))
QUALIFY bool_and(coalesce(isfinite(v), false)) OVER (PARTITION BY row_id)
