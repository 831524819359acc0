WITH members AS (${measured_genomes}), elites AS (
    SELECT population_id, genome_id AS elite_id, fitness AS elite_fitness, bits AS elite_bits
    FROM members WHERE fitness IS NOT NULL AND list_contains(bits, 1)
    QUALIFY row_number() OVER (PARTITION BY population_id ORDER BY fitness DESC, genome_id) = 1
), sizes AS (
    SELECT population_id, count(*) AS n_genomes, count(DISTINCT (bits, reals)) AS n_distinct, avg(fitness) AS mean_fitness
    FROM members GROUP BY ALL
)
SELECT * FROM sizes LEFT JOIN elites USING (population_id)
