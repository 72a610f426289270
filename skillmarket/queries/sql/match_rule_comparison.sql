SELECT skill_name, count(ingest_seq) AS substring_rows, count(*) FILTER (by_word_rule) AS word_rows,
       count(*) FILTER (by_token_rule) AS token_rows
FROM skill_terms LEFT JOIN ${term_matches} USING (skill_name)
GROUP BY skill_name
