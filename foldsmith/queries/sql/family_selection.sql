SELECT genome_id, population_id, family_no, is_child,
       CASE WHEN family_no IS NOT NULL THEN row_number() OVER family END::INTEGER AS family_rank, fitness
FROM (${measured_genomes})
WINDOW family AS (PARTITION BY population_id, family_no ORDER BY fitness DESC NULLS LAST, is_child, genome_id)
QUALIFY family_rank <= 2 OR (family_no IS NULL AND NOT is_child)
