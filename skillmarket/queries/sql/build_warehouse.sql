SELECT company_name, title, unnest(job), coalesce(array_to_string(skills, ', '), '') AS skills
FROM ${posted_jobs}
