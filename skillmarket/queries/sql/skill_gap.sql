SELECT skill_name FROM ${company_skill_gap} WHERE NOT held
