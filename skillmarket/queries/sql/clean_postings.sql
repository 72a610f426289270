SELECT * EXCLUDE (skills), coalesce(array_to_string(skills, ', '), '') AS extracted_skills
FROM ${tagged_postings}
