SELECT ingest_seq, rule, snapshot_id, rule = 'missing_title' AS blocks_load
FROM (
    SELECT ingest_seq, snapshot_id, unnest([
        CASE WHEN title IS NULL THEN 'missing_title' END,
        CASE WHEN company IS NULL THEN 'missing_company' END,
        CASE WHEN posted IS NULL THEN 'bad_date' END,
        CASE WHEN posted > fetch_date THEN 'future_date' END,
        CASE WHEN low <= 0 OR high <= 0 THEN 'salary_not_positive' END,
        CASE WHEN low > high THEN 'salary_reversed' END,
        CASE WHEN low IS NULL AND high IS NOT NULL THEN 'lone_salary_max' END
    ]) AS rule
    FROM (SELECT *, ${posting_date} AS posted, salary_min AS low, salary_max AS high FROM ${postings_without_nan})
    LEFT JOIN ${fetch_dates} USING (snapshot_id)
)
WHERE rule IS NOT NULL
