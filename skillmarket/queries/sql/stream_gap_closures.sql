SELECT company_name, skill_name, snapshot_id, ingest_seq, title
FROM raw_postings
JOIN ${extract_skills} USING (ingest_seq)
JOIN ${company_gaps} ON company_name = coalesce(company, 'Unknown')
WHERE list_contains(missing, skill_name)
QUALIFY row_number() OVER (PARTITION BY company_name, skill_name ORDER BY snapshot_id, ingest_seq) = 1
