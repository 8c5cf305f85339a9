-- uses: on_time_rows, feature_names
WITH measured AS (
    SELECT city, ts, measure, if(measure IN ('no2', 'o3', 'co', 'so2') AND value < 0, 0, value) AS value
    FROM (SELECT * EXCLUDE (write_id, written_at, nh3) FROM on_time_rows)
    UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (city, ts))))
), derived AS (
    SELECT feature, unnest(regexp_extract(feature, '(.+)_(lag|change|rolling)_(\d+)h', ['measure', 'kind', 'hours']))
    FROM feature_names WHERE regexp_matches(feature, '_\d+h$')
), dated AS (
    SELECT
        city, ts, hour(ts) AS hour, day(ts) AS day, month(ts) AS month,
        isodow(ts) - 1 AS day_of_week, (isodow(ts) > 5)::INT AS is_weekend,
        sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
        sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos
    FROM on_time_rows
), earlier AS (
    SELECT *, ts + to_hours(hours::INT) AS reaches FROM measured JOIN derived USING (measure)
)
SELECT city, ts, measure AS feature, value FROM measured
UNION ALL
SELECT * FROM (SELECT city, ts, COLUMNS(* EXCLUDE (city, ts))::DOUBLE FROM dated)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (city, ts))))
UNION ALL
SELECT d.city, d.ts, feature, value FROM dated d JOIN earlier e ON e.city = d.city AND reaches = d.ts WHERE kind = 'lag'
UNION ALL
SELECT m.city, m.ts, feature, m.value - e.value
FROM measured m JOIN earlier e ON e.city = m.city AND e.measure = m.measure AND reaches = m.ts WHERE kind = 'change'
UNION ALL
SELECT d.city, d.ts, feature, avg(value)
FROM dated d JOIN earlier e ON e.city = d.city AND e.ts <= d.ts AND d.ts < reaches WHERE kind = 'rolling' GROUP BY ALL
