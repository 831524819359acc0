SELECT search_id, line_no, count(*) FILTER (is_trial) OVER so_far - 1 AS trial_no,
       last_value(seed IGNORE NULLS) OVER so_far AS "restart", fitness, max(fitness) OVER so_far AS best_so_far
FROM (${log_lines}) WINDOW so_far AS (PARTITION BY search_id ORDER BY line_no) QUALIFY is_trial
