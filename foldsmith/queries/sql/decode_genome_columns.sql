SELECT genome_id, positions, len(positions)::INTEGER AS n_selected, coalesce(array_to_string(positions, ','), '') AS cols_text
FROM (SELECT genome_id, list_filter(range(len(bits)), lambda i: bits[i + 1] = 1)::INTEGER[] AS positions FROM genomes)
