SELECT search_id, make_timestamp(epoch_us(logged_at) // 3600000000 * 3600000000) AS hour_start, count(*) AS n_trials,
       count(*) - count(fitness) AS n_failed, avg(fitness) AS mean_fitness, max(fitness) AS max_fitness
FROM (${log_lines}) WHERE is_trial GROUP BY ALL
