SELECT row_number() OVER (ORDER BY count(*) DESC, company_name)::INT AS place, company_name, count(*) AS job_count
FROM jobs JOIN companies USING (company_id) GROUP BY company_name QUALIFY place <= 10
