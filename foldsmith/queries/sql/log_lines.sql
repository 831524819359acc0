-- Each log line once, with the value of the format that it matches.
SELECT search_id, line_no, logged_at,
       CASE WHEN regexp_full_match(line_text, '=== ga seed : [0-9]+ ===') THEN line_text[15:-5]::INTEGER END AS seed,
       CASE WHEN regexp_full_match(line_text, '=== generation : [0-9]+ ===') THEN line_text[18:-5]::INTEGER END AS generation,
       regexp_full_match(line_text, 'self\.fit : (nan|' || ${decimal} || ')') AS is_trial,
       CASE WHEN regexp_full_match(line_text, 'self\.fit : ' || ${decimal}) THEN line_text[12:]::DOUBLE END AS fitness,
       CASE WHEN regexp_full_match(line_text, 'score : ' || ${decimal}) THEN line_text[9:]::DOUBLE END AS score,
       CASE WHEN line_text LIKE 'cols : [%]' THEN line_text[9:-2] END AS cols,
       CASE WHEN line_text LIKE 'params : {%}' THEN line_text[11:-2] END AS params
FROM (SELECT DISTINCT * FROM search_log)
