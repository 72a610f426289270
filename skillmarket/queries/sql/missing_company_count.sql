SELECT count(*) AS filled FROM ${dedup_postings} WHERE company IS NULL
