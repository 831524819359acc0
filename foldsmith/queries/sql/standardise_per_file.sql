WITH cells AS (
    SELECT * FROM (${unlabelled_values}) JOIN (SELECT DISTINCT row_id, file_name FROM unlabelled_rows) USING (row_id)
), stats AS (
    SELECT file_name, feature, avg(v) AS mean, CASE WHEN min(v) = max(v) THEN 1 ELSE stddev_pop(v) END AS scale
    FROM cells GROUP BY ALL
)
SELECT row_id, file_name, list((v - mean) / scale ORDER BY feature) AS z
FROM cells JOIN stats USING (file_name, feature) GROUP BY ALL
