-- The genomes, with a failed measurement given as null.
SELECT * REPLACE (CASE WHEN NOT isnan(fitness) THEN fitness END AS fitness) FROM genomes
