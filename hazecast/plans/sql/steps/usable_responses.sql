SELECT DISTINCT *, json_array_length(try_cast(payload AS JSON), '$.hourly.time')::INT AS n_times
FROM backfill_responses
WHERE http_status = 200 AND feed IN ('air_quality', 'weather') AND n_times > 0
