SELECT 'kpi' AS section, 'total_jobs' AS label, count(*) AS figure FROM jobs
UNION ALL SELECT 'kpi', 'total_companies', count(*) FROM companies
UNION ALL SELECT 'market_skill', skill_name, count(*) FROM job_skills GROUP BY skill_name
UNION ALL SELECT 'top_skill', skill_name, mentions FROM ${top_skills}
UNION ALL SELECT 'gap_company', company_name, len(skills) FROM ${company_skill_sets}
UNION ALL
SELECT 'city', location, count(company_name) FROM ${stored_jobs} WHERE location <> 'Deutschland' GROUP BY location
