WITH records AS (
    SELECT snapshot_id, postings.*, len(fields) = 9 AS sound,
           len(fields) = 9 AND row_number() OVER (
               PARTITION BY snapshot_id, len(fields) = 9, title, company, location ORDER BY file_id, record_no
           ) = 1 AS kept
    FROM ${csv_postings} AS postings JOIN raw_csv_files USING (file_id) WHERE kind = 'raw'
), tests AS (
    -- Each metric with whether a record is in its sample, and whether it counts.
    SELECT snapshot_id, unnest([
        ('quarantined', sound IS NOT NULL, NOT sound), ('duplicates_removed', sound, NOT kept), ('kept', sound, kept),
        ('missing_title', sound, title IS NULL), ('missing_company', sound, company IS NULL),
        ('missing_location', sound, location IS NULL), ('missing_salary_min', sound, salary_min IS NULL),
        ('missing_salary_max', sound, salary_max IS NULL),
        ('missing_salary_is_predicted', sound, salary_is_predicted IS NULL),
        ('missing_created', sound, created IS NULL), ('missing_category', sound, category IS NULL),
        ('missing_description', sound, description IS NULL),
        ('companies_filled', kept, company IS NULL), ('with_salary', kept, salary_min IS NOT NULL)
    ]::STRUCT(metric VARCHAR, sampled BOOLEAN, counts BOOLEAN)[], recursive := true)
    FROM (SELECT DISTINCT snapshot_id FROM raw_csv_files) LEFT JOIN records USING (snapshot_id)
)
SELECT snapshot_id, metric, count(*) FILTER (sampled AND counts) AS n, count(*) FILTER (sampled) AS total,
       100::DOUBLE * n / nullif(total, 0) AS pct
FROM tests GROUP BY snapshot_id, metric
