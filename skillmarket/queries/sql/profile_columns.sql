SELECT snapshot_id, column_name,
       CASE WHEN column_name IN ('salary_min', 'salary_max') THEN 'double' ELSE 'string' END AS data_type,
       present, total - present AS missing, total
FROM (
    SELECT snapshot_id, count(*) AS total, count(COLUMNS(* EXCLUDE (ingest_seq, snapshot_id)))
    FROM ${postings_without_nan}
    GROUP BY snapshot_id
) UNPIVOT (present FOR column_name IN (
    title, company, location, salary_min, salary_max, salary_is_predicted, created, category, description
))
