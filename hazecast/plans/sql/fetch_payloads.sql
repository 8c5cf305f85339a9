-- uses: backfill_plan, usable_responses
SELECT
    p.city, chunk_no, p.feed, p.start_date, p.end_date,
    count(DISTINCT r.response_id) AS n_attempts,
    CASE WHEN count(u.response_id) > 0 THEN 'ok' WHEN n_attempts = 0 THEN 'pending' ELSE 'failed' END AS outcome,
    min(u.response_id) AS response_id,
    arg_min(u.n_times, u.response_id) AS n_times
FROM (SELECT *, unnest(['air_quality', 'weather']) AS feed FROM backfill_plan) p
LEFT JOIN backfill_responses r USING (city, feed, start_date, end_date)
LEFT JOIN usable_responses u ON u.response_id = r.response_id
GROUP BY p.city, chunk_no, p.feed, p.start_date, p.end_date
