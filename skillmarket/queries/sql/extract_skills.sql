SELECT ingest_seq, unnest(${description_skills}) AS skill_name FROM raw_postings
