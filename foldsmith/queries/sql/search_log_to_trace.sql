WITH lines AS (${log_lines}), markers AS (
    SELECT search_id, line_no, generation, last_value(seed IGNORE NULLS) OVER so_far AS "restart",
           lag(line_no) OVER so_far AS previous
    FROM lines WHERE seed IS NOT NULL OR generation IS NOT NULL
    WINDOW so_far AS (PARTITION BY search_id ORDER BY line_no)
)
SELECT m.search_id, m.line_no, m."restart", m.generation, count(t.fitness) AS n_trials,
       avg(t.fitness) AS mean_fitness, max(t.fitness) AS max_fitness, s.score
FROM markers m
LEFT JOIN lines t ON t.search_id = m.search_id AND t.line_no > coalesce(m.previous, -1) AND t.line_no < m.line_no
LEFT JOIN lines s ON s.search_id = m.search_id AND s.line_no = m.line_no + 1
WHERE m.generation IS NOT NULL GROUP BY ALL
