-- uses: clean_readings
SELECT city, edge, edge_no::INT AS edge_no, reading_id, ts, aqi, pm25, pm10
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY city ORDER BY ts, reading_id) AS "first",
        row_number() OVER (PARTITION BY city ORDER BY ts DESC, reading_id DESC) AS "last"
    FROM clean_readings
)
UNPIVOT (edge_no FOR edge IN ("first", "last"))
WHERE edge_no <= 5
