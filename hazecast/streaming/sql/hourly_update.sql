-- uses: polled_live_rows as live_rows, packed_live_features
SELECT * FROM packed_live_features
