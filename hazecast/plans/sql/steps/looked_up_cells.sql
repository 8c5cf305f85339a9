-- uses: online_lookup
SELECT city, TIMESTAMP '2025-02-16 20:30' AS ts, feature, feature_value AS value FROM online_lookup
