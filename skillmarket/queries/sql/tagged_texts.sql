-- Each distinct description with its lowest ingest_seq, and whether it shows a skill.
SELECT *, len(${description_skills}) > 0 AS has_skill
FROM (SELECT description, min(ingest_seq) AS ingest_seq FROM raw_postings WHERE description IS NOT NULL GROUP BY ALL)
