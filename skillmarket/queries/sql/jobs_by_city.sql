SELECT title, company_name, category FROM jobs JOIN companies USING (company_id) WHERE location = 'Berlin'
