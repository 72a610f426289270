-- Every eligible company's skills, the market and the missing skills, as lists.
SELECT *, [skill FOR skill IN market IF NOT list_contains(skills, skill)] AS missing
FROM (SELECT *, ${market_list} AS market FROM ${company_skill_sets})
