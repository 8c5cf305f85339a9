-- uses: dedup_readings, upsert_live
SELECT ts, * EXCLUDE (ts, reading_id, n_copies), 'history' AS source FROM dedup_readings
UNION ALL
SELECT ts, * EXCLUDE (ts, write_id, written_at), 'live' FROM upsert_live ANTI JOIN dedup_readings USING (city, ts)
