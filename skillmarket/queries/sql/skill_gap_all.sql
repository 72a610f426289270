SELECT company_name, array_to_string(skills, ', ') AS company_skills, array_to_string(market, ', ') AS market_skills,
       coalesce(array_to_string(missing, ', '), '') AS missing_skills, len(missing)::INT AS missing_count
FROM ${company_gaps}
