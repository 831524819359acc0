SELECT search_id, line_no, score, replace(cols, ' ', '') AS cols_text,
       replace(replace(replace(params, ' ', ''), '''', ''), ':', '=') AS param_text
FROM (${log_reports}) QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY score DESC, line_no) = 1
