SELECT snapshot_id, age_band, count(*) AS postings,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY snapshot_id) AS pct
FROM (
    SELECT snapshot_id, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'future' WHEN age <= 9 THEN '0-9'
                             WHEN age <= 29 THEN '10-29' WHEN age <= 364 THEN '30-364' ELSE '365+' END AS age_band
    FROM (
        SELECT snapshot_id, fetch_date - ${posting_date} AS age
        FROM ${dedup_postings} LEFT JOIN ${fetch_dates} USING (snapshot_id)
    )
)
GROUP BY snapshot_id, age_band
