SELECT DISTINCT folder, file_name, dense_rank() OVER above AS point_no, score,
       (sum(true_class) OVER above)::BIGINT AS tp, (sum(1 - true_class) OVER above)::BIGINT AS fp,
       avg(true_class) OVER above AS "precision",
       sum(true_class) OVER above / nullif(sum(true_class) OVER whole, 0) AS recall,
       sum(1 - true_class) OVER above / nullif(sum(1 - true_class) OVER whole, 0) AS fp_rate
FROM (${file_scores})
WINDOW whole AS (PARTITION BY folder, file_name), above AS (PARTITION BY folder, file_name ORDER BY score DESC)
