WITH texts AS (
    SELECT t.train_path, t.target_col, l.file_id, l.cells[list_position(l.header, t.target_col)] AS cell
    FROM (SELECT DISTINCT train_path, target_col FROM run_manifest) t
    LEFT JOIN (${raw_rows}) l ON l.data_path = t.train_path AND l.well_formed
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(cell, ${decimal}) THEN cell::DOUBLE END AS v FROM texts
), report AS (
    SELECT train_path, target_col, count(file_id) AS n_records, count(file_id) - count(v) AS n_not_number,
           count(*) FILTER (v <> floor(v)) AS n_fractional, min(v) AS min_label, max(v) AS max_label,
           count(DISTINCT v) FILTER (v = floor(v)) AS n_classes
    FROM numbers GROUP BY ALL
)
SELECT *, n_not_number = 0 AND n_fractional = 0 AND n_classes >= 2
          AND min_label = 0 AND max_label = n_classes - 1 AS valid
FROM report
