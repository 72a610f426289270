-- The terms in the enclosing row's description, in vocabulary order.
SELECT coalesce(list(skill_name ORDER BY term_id), [])
FROM ${marked_description} JOIN ${marked_terms} ON contains(marked, as_word)
