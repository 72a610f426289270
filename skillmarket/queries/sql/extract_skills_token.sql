SELECT ingest_seq, skill_name, by_word_rule FROM ${term_matches} WHERE by_token_rule
