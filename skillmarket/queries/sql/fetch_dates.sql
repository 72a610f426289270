-- The UTC date of every fetch.
SELECT snapshot_id, make_timestamp(epoch_us(started_at))::DATE AS fetch_date FROM fetch_runs
