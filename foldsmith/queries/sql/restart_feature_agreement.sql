WITH openings AS (
    SELECT search_id, line_no AS opened_at FROM (${log_lines}) WHERE seed IS NOT NULL
), winners AS (
    SELECT r.search_id, r.score, list_distinct(regexp_extract_all(r.cols, '[0-9]+')::INTEGER[]) AS positions
    FROM (${log_reports}) r ASOF JOIN openings o ON r.search_id = o.search_id AND r.line_no > o.opened_at
    QUALIFY row_number() OVER (PARTITION BY r.search_id, o.opened_at ORDER BY r.score DESC, r.line_no) = 1
)
SELECT search_id, feature_pos, count(*) AS n_selected, n_restarts, avg(score) AS mean_score
FROM (SELECT *, unnest(positions) AS feature_pos FROM winners)
JOIN (SELECT search_id, count(*) AS n_restarts FROM winners GROUP BY ALL) USING (search_id) GROUP BY ALL
