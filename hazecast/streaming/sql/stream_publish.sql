-- uses: clean_writes, online_numbers
WITH written AS (
    SELECT city, field_name, last(value ORDER BY ts, written_at, write_id) AS field_value, true AS is_updated
    FROM (SELECT *, epoch(ts) AS _timestamp FROM clean_writes)
    UNPIVOT (value FOR field_name IN (COLUMNS(* EXCLUDE (city, ts, write_id, written_at))))
    GROUP BY city, field_name
)
SELECT * FROM written
UNION ALL
SELECT city, field_name, number, false FROM online_numbers ANTI JOIN written USING (city, field_name)
