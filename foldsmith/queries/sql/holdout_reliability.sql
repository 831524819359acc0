SELECT folder, file_name, least(floor(score * 10), 9)::INTEGER AS bin_no, count(*) AS n_rows,
       avg(score) AS predicted_share, count(*) FILTER (positive) / count(*) AS observed_share
FROM (${file_scores}) WHERE score BETWEEN 0 AND 1 GROUP BY ALL
