SELECT company_name, title, unnest(job) FROM ${posted_jobs} ANTI JOIN ${stored_jobs} USING (company_name, title)
