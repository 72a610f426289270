-- Each listing once per snapshot that holds it, with the snapshot's place among those with rows.
SELECT DISTINCT title, company, location, snapshot_id, dense_rank() OVER (ORDER BY snapshot_id) AS place
FROM raw_postings
