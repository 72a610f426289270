SELECT snapshot_id, count(ingest_seq) AS rows_before, count(kept) AS rows_after, rows_before - rows_after AS removed,
       100 * removed / nullif(rows_before, 0) AS removed_pct, count(kept) FILTER (company IS NULL) AS companies_filled,
       count(kept) FILTER (NOT isnan(salary_min)) AS with_salary,
       100 * with_salary / nullif(rows_after, 0) AS salary_pct
FROM raw_postings
LEFT JOIN (SELECT ingest_seq, true AS kept FROM ${dedup_postings}) USING (ingest_seq)
FULL JOIN fetch_runs USING (snapshot_id)
GROUP BY snapshot_id
