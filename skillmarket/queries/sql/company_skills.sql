SELECT unnest(skills) AS skill_name FROM ${company_skill_sets} WHERE company_name = 'Tannvik Datenwerk AG'
