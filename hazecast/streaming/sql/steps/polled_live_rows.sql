-- uses: upsert_live, stream_ingest
SELECT * FROM (FROM upsert_live UNION ALL BY NAME FROM stream_ingest)
QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY polled_at DESC NULLS LAST, poll_id DESC) = 1
