-- uses: reading_distances
SELECT city, ts, previous_ts, gap_hours FROM reading_distances WHERE gap_hours > 2
