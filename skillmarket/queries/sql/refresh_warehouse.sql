WITH kept AS (
    SELECT * FROM ${flatten_postings} WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, title, company, location ORDER BY query_idx, page, hit_no) = 1
), fetched AS (
    SELECT coalesce(company, 'Unknown') AS company_name, title, true AS takes_loads,
           first(struct_pack(location, category, created_date) ORDER BY snapshot_id, query_idx, page, hit_no) AS job,
           flatten(list(skills)) AS found
    FROM (SELECT *, ${posting_date} AS created_date, ${description_skills} AS skills FROM kept)
    GROUP BY company_name, title
), afterwards AS (
    SELECT stored.*, found FROM ${stored_jobs} AS stored LEFT JOIN fetched USING (company_name, title, takes_loads)
    UNION ALL BY NAME
    SELECT company_name, title, unnest(job), found FROM fetched ANTI JOIN ${stored_jobs} USING (company_name, title)
)
SELECT job_id AS stored_job_id, company_name, title, location, category, created_date,
       coalesce(array_to_string(list_sort(list_distinct(list_concat(skills, found))), ', '), '') AS skills
FROM afterwards
