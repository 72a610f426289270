SELECT company_name, title, unnest(added_skills) AS skill_name FROM ${loaded_jobs}
