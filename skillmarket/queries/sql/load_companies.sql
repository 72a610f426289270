SELECT DISTINCT company_name FROM ${posted_jobs} ANTI JOIN companies USING (company_name)
