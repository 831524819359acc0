WITH cells AS (
    SELECT run_id, string_split(unnest(string_split(param_text, ',')), '=') AS pieces,
           generate_subscripts(string_split(param_text, ','), 1) AS place
    FROM run_manifest
), winners AS (
    SELECT run_id, pieces[1] AS param_name, arg_max(pieces[2], place) AS cell FROM cells WHERE len(pieces) > 1 GROUP BY ALL
)
SELECT run_id, param_name,
       CASE WHEN coalesce(param_text, '0') = '0' THEN 'default' WHEN coalesce(cell, '') = '' THEN 'missing'
            WHEN regexp_full_match(cell, ${decimal}) THEN 'given' ELSE 'bad' END AS status,
       CASE WHEN regexp_full_match(cell, ${decimal}) THEN cell::DOUBLE END AS param_value
FROM run_manifest JOIN param_space USING (learner) LEFT JOIN winners USING (run_id, param_name)
