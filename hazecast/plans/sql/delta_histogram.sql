-- uses: training_examples
WITH ranges AS (
    SELECT horizon_h, if(min(delta) = max(delta), 0.5, 0) AS margin, min(delta) - margin AS low, max(delta) + margin AS high
    FROM training_examples GROUP BY horizon_h
), counts AS (
    SELECT horizon_h, least(floor(60 * (delta - low) / (high - low)), 59) AS bin_no, count(*) AS n
    FROM training_examples JOIN ranges USING (horizon_h) GROUP BY ALL
)
SELECT
    horizon_h, bin_no::INT AS bin_no, low + bin_no * (high - low) / 60 AS bin_low,
    low + (bin_no + 1) * (high - low) / 60 AS bin_high, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(60)) AS bin_no FROM ranges) LEFT JOIN counts USING (horizon_h, bin_no)
