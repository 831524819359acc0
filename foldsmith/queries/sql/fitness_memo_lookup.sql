WITH copies AS (
    SELECT genome_id, fitness IS NULL AS waiting, first_value(genome_id) OVER same AS source_id,
           first_value(fitness) OVER same AS known
    FROM (${measured_genomes})
    WINDOW same AS (PARTITION BY population_id, bits, reals ORDER BY fitness IS NULL, genome_id)
)
SELECT genome_id, CASE WHEN known IS NOT NULL THEN 'known' WHEN genome_id = source_id THEN 'measure' ELSE 'wait' END AS outcome,
       source_id, known AS fitness
FROM copies WHERE waiting
