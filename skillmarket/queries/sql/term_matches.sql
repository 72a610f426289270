-- Each posting and term that it holds as a substring, and whether the word and token rules find it too.
SELECT ingest_seq, skill_name, contains(marked, as_word) AS by_word_rule,
       contains(marked, as_token) AS by_token_rule
FROM (SELECT ingest_seq, lower(description) AS lowered, ${marked_description} AS marked FROM raw_postings)
JOIN ${marked_terms} ON contains(lowered, lower(skill_name))
