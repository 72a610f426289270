SELECT category, job_count, coalesce(array_to_string(held, ', '), '') AS skills,
       coalesce(array_to_string([s FOR s IN market IF NOT list_contains(held, s)], ', '), '') AS missing_skills
FROM (
    SELECT category, count(*) AS job_count, list_sort(list_distinct(flatten(list(skills)))) AS held,
           ${market_list} AS market
    FROM ${stored_jobs} GROUP BY category
)
