SELECT company_name, 'Briefing for ' || company_name || '.' AS briefing FROM ${company_skill_sets}
