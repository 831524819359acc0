SELECT sample_id, count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'test') AS n_test,
       count(DISTINCT true_class) AS n_classes
FROM (SELECT sample_id, true_class, 'train' AS side FROM binary_train
      UNION ALL SELECT sample_id, true_class, 'test' FROM binary_test)
WHERE sample_id IS NOT NULL GROUP BY sample_id HAVING count(*) > 1
