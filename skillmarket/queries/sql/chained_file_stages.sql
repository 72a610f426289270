WITH cleaned AS (
    SELECT * REPLACE (
        CASE WHEN title NOT IN ${missing_value_tokens} THEN title END AS title,
        CASE WHEN company NOT IN ${missing_value_tokens} THEN company END AS company,
        CASE WHEN location NOT IN ${missing_value_tokens} THEN location END AS location,
        CASE WHEN category NOT IN ${missing_value_tokens} THEN category END AS category
    ), salary_min IS NOT NULL AS has_salary_data
    FROM ${flatten_postings}
), kept AS (
    SELECT * FROM cleaned WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, title, company, location ORDER BY query_idx, page, hit_no) = 1
), loaded AS (
    SELECT coalesce(company, 'Unknown') AS company_name, title,
           first(job ORDER BY snapshot_id, query_idx, page, hit_no) AS job, flatten(list(skills)) AS found
    FROM (SELECT *, ${job_values} AS job, ${description_skills} AS skills FROM kept)
    GROUP BY company_name, title
)
SELECT company_name, title, job.location, job.category, job.has_salary_data, job.salary_is_predicted, job.created_date,
       coalesce(array_to_string(list_sort(list_distinct(found)), ', '), '') AS skills
FROM loaded
