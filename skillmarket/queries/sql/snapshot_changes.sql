SELECT *, coalesce(lag(listings) OVER (ORDER BY snapshot_id), 0) - continued AS gone
FROM (
    SELECT snapshot_id, count(*) AS listings, count(*) FILTER (pause IS NULL) AS first_seen,
           count(*) FILTER (pause = 1) AS continued, count(*) FILTER (pause > 1) AS returned
    FROM (
        SELECT *, place - lag(place) OVER (PARTITION BY title, company, location ORDER BY place) AS pause
        FROM ${listing_sightings}
    )
    GROUP BY snapshot_id
)
