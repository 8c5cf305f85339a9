-- uses: clean_writes
SELECT * FROM clean_writes WHERE written_at <= ts + INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY written_at DESC, write_id DESC) = 1
