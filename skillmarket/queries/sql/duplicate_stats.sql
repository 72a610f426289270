SELECT *, rows_before - rows_after AS removed, 100 * removed / nullif(rows_before, 0) AS pct
FROM (SELECT (SELECT count(*) FROM raw_postings) AS rows_before, count(*) AS rows_after FROM ${dedup_postings})
