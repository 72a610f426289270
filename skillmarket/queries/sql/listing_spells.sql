SELECT title, company, location, min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id,
       count(*)::INT AS snapshots,
       (last(fetch_date ORDER BY place) - first(fetch_date ORDER BY place))::INT AS days_listed,
       max(snapshot_id) = (SELECT max(snapshot_id) FROM raw_postings) AS still_open
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY title, company, location ORDER BY place) AS spell
    FROM ${listing_sightings}
)
LEFT JOIN ${fetch_dates} USING (snapshot_id)
GROUP BY title, company, location, spell
