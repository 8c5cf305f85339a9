-- uses: usable_responses as bodies, payload_positions
SELECT response_id, pos, * EXCLUDE (response_id, pos, start_date, end_date, http_status, n_times)
FROM payload_positions
