WITH located AS (SELECT * FROM n_airport WHERE tz_name IS NOT NULL AND utc_offset IS NOT NULL),
per_offset AS (SELECT tz_name, utc_offset, COUNT(*) AS n FROM located GROUP BY tz_name, utc_offset),
ranked AS (SELECT tz_name, utc_offset, n, ROW_NUMBER() OVER (PARTITION BY tz_name ORDER BY n DESC, utc_offset) AS rk,
                  SUM(n) OVER (PARTITION BY tz_name) AS zone_airports FROM per_offset)
SELECT a.airport_id, a.name, a.tz_name, a.utc_offset, r.utc_offset AS zone_offset, CAST(r.zone_airports AS BIGINT) AS zone_airports
FROM located a JOIN ranked r ON r.tz_name = a.tz_name AND r.rk = 1
WHERE a.utc_offset <> r.utc_offset
