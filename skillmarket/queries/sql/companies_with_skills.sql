SELECT company_name FROM ${company_skill_sets}
