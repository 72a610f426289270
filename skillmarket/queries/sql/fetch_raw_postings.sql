SELECT * FROM ${flatten_postings}
