WITH entries AS (
    SELECT *, (SELECT count(*) FROM param_space e
               WHERE e.learner = p.learner AND e.param_id <= p.param_id AND e.kind IN ('int', 'float')) AS gene
    FROM param_space p
)
SELECT genome_id, param_name,
       CASE kind WHEN 'int' THEN trunc(reals[gene] * (high - low + 1) + low)
                 WHEN 'float' THEN low + reals[gene] * (high - low) ELSE low END AS param_value
FROM genomes JOIN entries USING (learner)
