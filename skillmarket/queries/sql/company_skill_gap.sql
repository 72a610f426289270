SELECT skill_name, skill_name IN ${company_skills} AS held FROM ${market_skills} WHERE EXISTS ${company_skills}
