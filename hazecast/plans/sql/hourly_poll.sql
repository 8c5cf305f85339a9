-- uses: poll_bodies as bodies, payload_positions
WITH attempts AS (
    SELECT DISTINCT *, date_trunc('hour', polled_at) AS run_hour,
        poll_id IN (SELECT poll_id FROM payload_positions WHERE feed = 'air_quality') AS succeeded,
        poll_id IN (
            SELECT poll_id FROM payload_positions WHERE feed = 'weather' AND ts <= date_trunc('hour', polled_at)
        ) AS has_weather
    FROM live_polls
), tallies AS (
    SELECT city, run_hour, count(*) AS n_attempts, count(*) FILTER (NOT succeeded) AS n_failed
    FROM attempts GROUP BY ALL
), successes AS (
    SELECT * FROM attempts WHERE succeeded
    QUALIFY 1 = row_number() OVER (PARTITION BY city, run_hour ORDER BY polled_at DESC, poll_id DESC)
), planned AS (
    SELECT *, unnest((SELECT list(DISTINCT run_hour) FROM attempts)) AS run_hour FROM locations
)
SELECT city, run_hour, latitude, longitude, coalesce(n_attempts, 0) AS n_attempts, coalesce(n_failed, 0) AS n_failed,
    CASE WHEN tallies.n_attempts IS NULL THEN 'unanswered' WHEN poll_id IS NULL THEN 'failed'
        WHEN has_weather THEN 'ok' ELSE 'no_weather' END AS outcome,
    poll_id, polled_at, aq_payload, wx_payload
FROM planned LEFT JOIN tallies USING (city, run_hour) LEFT JOIN successes USING (city, run_hour)
