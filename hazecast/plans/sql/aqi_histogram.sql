-- uses: clean_readings
WITH ranges AS (
    SELECT city, if(min(aqi) = max(aqi), 0.5, 0) AS margin, min(aqi) - margin AS low, max(aqi) + margin AS high
    FROM clean_readings WHERE aqi IS NOT NULL GROUP BY city
), counts AS (
    SELECT city, least(floor(50 * (aqi - low) / (high - low)), 49) AS bin_no, count(*) AS n
    FROM clean_readings JOIN ranges USING (city) WHERE aqi IS NOT NULL GROUP BY ALL
)
SELECT
    city, bin_no::INT AS bin_no, low + bin_no * (high - low) / 50 AS bin_low,
    low + (bin_no + 1) * (high - low) / 50 AS bin_high, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges) LEFT JOIN counts USING (city, bin_no)
