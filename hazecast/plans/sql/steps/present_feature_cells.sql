-- uses: feature_cells
SELECT city, ts, feature, value FROM feature_cells WHERE is_feature AND value IS NOT NULL
