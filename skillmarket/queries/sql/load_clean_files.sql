WITH delivered AS (
    SELECT company AS company_name, title, first(job ORDER BY file_id, record_no) AS job,
           flatten(list(skills)) AS listed, true AS takes_loads
    FROM (SELECT *, ${job_values} AS job FROM ${delivered_clean_postings})
    GROUP BY company, title
), afterwards AS (
    SELECT stored.*, listed FROM ${stored_jobs} AS stored LEFT JOIN delivered USING (company_name, title, takes_loads)
    UNION ALL BY NAME
    SELECT company_name, title, unnest(job), listed FROM delivered ANTI JOIN ${stored_jobs} USING (company_name, title)
)
SELECT job_id AS stored_job_id, company_name, title, location, salary_min, salary_max, has_salary_data,
       salary_is_predicted, created_date, category,
       coalesce(array_to_string(list_sort(list_distinct(list_concat(skills, listed))), ', '), '') AS skills
FROM afterwards
