SELECT skill_name, count(kept) AS any_row, count(*) FILTER (kept) AS kept_row, count(*) FILTER (NOT kept) AS lost
FROM skill_terms
LEFT JOIN (
    SELECT skill_name, bool_or(ingest_seq IN (SELECT ingest_seq FROM ${dedup_postings})) AS kept
    FROM raw_postings JOIN ${extract_skills} USING (ingest_seq)
    GROUP BY snapshot_id, title, company, location, skill_name
) USING (skill_name)
GROUP BY skill_name
