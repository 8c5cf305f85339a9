SELECT DISTINCT poll_id, city, polled_at, 'air_quality' AS feed, aq_payload AS payload FROM live_polls
UNION ALL
SELECT DISTINCT poll_id, city, polled_at, 'weather', wx_payload FROM live_polls
